"""Jobs over named tables: curation, run diffs, history, reports and market analysis.

Every job takes ``(spark, tables_dir, ...)`` and returns a lazy DataFrame; the
``publish_*`` functions also write their outputs.
"""
