"""Jobs over named tables. Every job takes ``(spark, tables_dir)``, where
``tables_dir`` holds one ``<name>.parquet`` table per input, and returns a
DataFrame; the stages they reuse are written under the checkpoint folder."""
