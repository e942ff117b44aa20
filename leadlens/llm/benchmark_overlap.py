"""Find benchmark passages in a corpus by a prefix-filtered set join, in DataFrame functions only.

Every benchmark item is cut into windows of ten consecutive words; a shorter
item is one window. A window is seen as the set of its three-word shingles. A
document that contains the window contains all of them, so one shingle, the
rarest in the corpus, is a sufficient prefix: only documents that hold it are
candidates. The place of the shingle tells where the window would have to
start, which settles the length and positional bounds, and the words from
there on are compared with the window in full.

Letters A-Z are lower-cased; words are runs of ASCII letters and digits and of
any characters beyond ASCII.

Defined cases: a null or empty text has no words and no hits; an item without
words never occurs; items with equal ids count once, and an item without an id
marks words but is not listed; repeated documents are judged alike; an empty
benchmark leaves every document clean; other columns of the input are ignored.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import read_documents, stored

GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
SHINGLE = 3
#: Shingle tables up to this many rows (8 bytes each) are sent to every task; larger ones are joined by shuffling.
BROADCAST_ROWS = 2_000_000
#: Stands for the document itself, at the head of its shingles.
WHOLE = 0


def matching_words(text: Column) -> Column:
    """The words of a text as they are compared."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, GAPS), "")


def shingles(words: Column, width: int) -> Column:
    """A 64-bit hash of `width` words from every place on; none where fewer are left."""
    last = F.greatest(F.size(words) - (width - 1), F.lit(0))
    return F.transform(F.slice(words, 1, last), lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, width)]))


def item_windows(items: DataFrame) -> DataFrame:
    """Rows (item, phrase, size): the windows of every item, words joined by one space."""
    rows = items.select(F.col("item_id").cast("string").alias("item"), matching_words(F.col("text")).alias("w"))
    last = F.greatest(F.size("w") - WINDOW, F.lit(0))
    cut = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("w", i + 1, WINDOW))
    windows = rows.where(F.size("w") > 0).select("item", F.explode(cut).alias("w"))
    return windows.select("item", F.array_join("w", " ").alias("phrase"), F.size("w").alias("size")).distinct()


def phrase_shingles(phrases: DataFrame) -> DataFrame:
    """Rows (phrase_id, size, width, offset, token): all shingles of every distinct window."""
    w = F.split("phrase", " ")
    by_width = [phrases.where(F.col("size") == k if k < SHINGLE else F.col("size") >= k).select(
        "phrase_id", "size", F.lit(k).alias("width"), F.posexplode(shingles(w, k)).alias("offset", "token"))
        for k in range(1, SHINGLE + 1)]
    return by_width[0].unionByName(by_width[1]).unionByName(by_width[2])


def _small_side(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def shingle_places(docs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Rows (doc_id, row_key, n_words, place, token): where documents hold one of the rows (width, token) of `tokens`.

    Every document also gets one row with place -1, so that its words need not be counted again.
    """
    widths = [r["width"] for r in tokens.select("width").distinct().collect()]
    wanted = _small_side(stored(tokens.select("token").distinct().union(
        tokens.sparkSession.range(1).select(F.lit(WHOLE))), "benchmark-tokens"))
    found = None
    for width in sorted(widths) or [SHINGLE]:
        head = F.array(F.lit(WHOLE)) if found is None else F.array(F.lit(None).cast("long"))
        rows = docs.select("doc_id", "row_key", F.size("w").alias("n_words"), F.concat(head, shingles(F.col("w"), width)).alias("tokens"))
        # An inner explode would first filter on the size of `tokens`, which computes them once more for every word.
        rows = rows.select("doc_id", "row_key", "n_words", F.posexplode_outer("tokens").alias("place", "token"))
        found = rows if found is None else found.unionByName(rows)
    return found.join(wanted, "token").withColumn("place", F.col("place") - 1)


def rarest_shingles(tokens: DataFrame, places: DataFrame) -> DataFrame:
    """For every window whose shingles all occur, the one with the fewest places in the corpus."""
    seen = places.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    ranked = tokens.join(seen, "token", "left").groupBy("phrase_id", "size").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token", "offset")).alias("first"))
    return ranked.where("first.n > 0").select("phrase_id", "size", "first.token", "first.offset")


def covered(spans: Column) -> Column:
    """Number of places inside any of the sorted (start, size) spans."""
    return F.aggregate(
        spans, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["start"] + s["size"]).alias("end"),
            (a["n"] + F.greatest(F.lit(0), s["start"] + s["size"] - F.greatest(a["end"], s["start"]))).alias("n")),
        lambda a: a["n"])


def mark_overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256) of every document, for the windows of `items`."""
    windows = stored(item_windows(items), "benchmark-windows")
    phrases = stored(windows.select("phrase", "size").distinct().withColumn(
        "phrase_id", F.monotonically_increasing_id()), "benchmark-phrases")
    tokens = stored(phrase_shingles(phrases), "benchmark-shingles")
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    places = stored(shingle_places(texts.select("doc_id", "row_key", matching_words(F.col("text")).alias("w")), tokens),
                    "shingle-places")
    whole = places.where("place < 0").select("doc_id", "row_key", F.col("n_words").cast("long").alias("n_words"))
    matched = stored(_compare(texts, _candidates(places, tokens, phrases)), "benchmark-matches").where("n_hit > 0")
    listed = matched.join(_listed(matched, phrases, windows), "found", "left")
    none = F.lit(0).cast("long")
    return whole.join(listed, "row_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", none).alias("n_hit"), F.coalesce("n_items", none).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"))


def _candidates(places: DataFrame, tokens: DataFrame, phrases: DataFrame) -> DataFrame:
    """Per document, the spans where windows may stand: by their rarest shingle, within the document's length."""
    inside = places.where("place >= 0")
    first = rarest_shingles(tokens, inside).join(phrases.select("phrase_id", "phrase"), "phrase_id")
    possible = inside.join(first, "token").withColumn("start", F.col("place") - F.col("offset"))
    return possible.where("start >= 0 and start + size <= n_words").groupBy("row_key").agg(
        F.collect_set(F.struct("start", "size", "phrase_id", "phrase")).alias("spans"))


def _compare(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """(row_key, n_hit, phrases, found) of every document with candidates: what is left of them after comparing word by word."""
    rows = texts.join(spans, "row_key").select("row_key", "spans", matching_words(F.col("text")).alias("w"))
    same = F.filter("spans", lambda s: F.array_join(F.slice("w", s["start"] + 1, s["size"]), " ") == s["phrase"])
    real = rows.select("row_key", F.array_sort(same).alias("real"))
    return real.select("row_key", covered(F.col("real")).alias("n_hit"),
                       F.array_sort(F.array_distinct("real.phrase_id")).alias("phrases")).dropDuplicates(["row_key"]).withColumn(
        "found", F.sha2(F.array_join("phrases", ","), 256))


def _listed(matched: DataFrame, phrases: DataFrame, windows: DataFrame) -> DataFrame:
    """Items per distinct set of found windows; documents with the same passages share the work."""
    sets = matched.groupBy("found").agg(F.first("phrases").alias("phrases"))
    owners = windows.where("item is not null").join(phrases, ["phrase", "size"]).select("phrase_id", "item")
    pairs = sets.select("found", F.explode("phrases").alias("phrase_id")).join(owners, "phrase_id")
    return pairs.groupBy("found").agg(F.sort_array(F.collect_set("item")).alias("items")).select(
        "found", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    marked = mark_overlaps(read_documents(spark, base_dir), items)
    return marked.withColumn("contaminated", F.col("n_hit") > 0)
