"""Named jobs. Each takes (spark, base_dir), reads the input tables under
base_dir and returns a DataFrame; jobs that publish tables write them under
the session's warehouse folder (see leadlens.session)."""
