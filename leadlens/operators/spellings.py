"""Items that are probably one item spelled differently.

Texts are compared in lower case with single spaces. Two texts within k edits
of each other share all but 2k of their letter pairs, so they share one among
the 2k + 1 rarest of each. Only texts with a rare letter pair in common at
nearly the same place, and with the same digits, are compared in full; common
words and endings never bring texts together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.text import WHITESPACE
from leadlens.session import materialize

#: One edit is allowed for this many characters of the longer text.
CHARACTERS_PER_EDIT = 10
_START = "\u0001"


def plain_form(text: Column) -> Column:
    """Lower case, every run of white space one space."""
    return F.regexp_replace(F.lower(text), f"[{WHITESPACE}]+", " ")


def _letter_pairs(form: Column) -> Column:
    """Every character with the one before it, and its place."""
    padded = F.concat(F.lit(_START), form)
    return F.transform(F.sequence(F.lit(1), F.char_length(form)),
                       lambda i: F.struct(i.alias("place"), F.substring(padded, i, F.lit(2)).alias("letters")))


def _rare_pairs(forms: DataFrame) -> DataFrame:
    """The letter pairs of every form that a near text must share one of, repeated pairs numbered."""
    same = Window.partitionBy("dimension", "form", "letters").orderBy("place")
    pairs = forms.select("dimension", "digits", "form", F.inline(_letter_pairs(F.col("form")))).withColumn(
        "nth", F.row_number().over(same))
    holders = pairs.groupBy("dimension", "letters", "nth").agg(F.count(F.lit(1)).alias("holders"))
    rarest = Window.partitionBy("dimension", "form").orderBy("holders", "letters", "nth")  # one text's pairs
    # A text of n characters may match one of up to 10 n / 9, which allows n / 9 edits.
    edits = F.floor(F.char_length("form") / (CHARACTERS_PER_EDIT - 1))
    return pairs.join(holders, ["dimension", "letters", "nth"]).withColumn("rarity", F.row_number().over(rarest)).where(
        F.col("rarity") <= 2 * edits + 1).select("dimension", "digits", "form", "letters", "nth")


def similar_spellings(attributed: DataFrame) -> DataFrame:
    """Pairs of one dimension's entities whose texts differ by at most one edit in ten characters, digits being equal.

    `entity` is the one with more rows (ties: the smaller text), `variant` the
    other. Every such pair is listed.
    """
    counted = attributed.groupBy("dimension", "entity").agg(F.count(F.lit(1)).alias("row_count"))
    entities = materialize(counted.withColumn("form", plain_form(F.col("entity"))))
    forms = entities.select("dimension", "form", F.regexp_replace("form", "[^0-9]", "").alias("digits")).distinct()
    rare = materialize(_rare_pairs(forms))
    key = ["dimension", "digits", "letters", "nth"]
    longer = F.greatest(F.char_length("form"), F.char_length("other"))
    allowed = F.floor(longer / CHARACTERS_PER_EDIT).cast("int")
    near = rare.join(rare.withColumnRenamed("form", "other"), key).where(F.col("form") < F.col("other")).where(
        F.abs(F.char_length("form") - F.char_length("other")) <= allowed).select("dimension", "form", "other").distinct()
    near = near.withColumn("distance", F.levenshtein("form", "other")).where(F.col("distance") <= allowed)
    equal = forms.select("dimension", "form", F.col("form").alias("other"), F.lit(0).alias("distance"))
    side = lambda form, name: entities.select("dimension", F.col("form").alias(form), F.struct(
        (-F.col("row_count")).alias("order"), "entity").alias(name))
    pairs = near.unionByName(equal).join(side("form", "a"), ["dimension", "form"]).join(
        side("other", "b"), ["dimension", "other"]).where((F.col("form") != F.col("other")) | (F.col("a") < F.col("b")))
    first, second = F.least("a", "b"), F.greatest("a", "b")
    return pairs.select(
        "dimension", first["entity"].alias("entity"), second["entity"].alias("variant"), "distance",
        (-first["order"]).alias("row_count"), (-second["order"]).alias("variant_row_count"))
