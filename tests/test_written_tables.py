"""Tables the jobs write beside their results."""

from pyspark.sql import functions as F

from glucoframe.plans import ingestion as ing
from glucoframe.plans import quality as qa
from glucoframe.sources.tables import SURVEY_RESPONSES, read_table
from oracle import rows_of_spark


def test_curated_and_quarantine_cover_current_rows(spark, odd_dir, scratch):
    quarantine = qa.quarantine_invalid_responses(spark, odd_dir, out_dir=scratch)
    stored = spark.read.parquet(f"{scratch}/survey_checked")
    assert set(SURVEY_RESPONSES.fieldNames()) <= set(stored.columns)
    curated = stored.where(F.col("_table") == "curated")
    assert curated.where(F.col("reason").isNotNull()).count() == 0
    current = ing.current_responses(spark, odd_dir)
    assert curated.count() + quarantine.count() == current.count()
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_csv_ingest_stores_rows_and_quarantine_once_per_batch(spark, odd_dir, scratch):
    first = rows_of_spark(ing.ingest_survey_csv(spark, odd_dir, out_dir=scratch))
    again = rows_of_spark(ing.ingest_survey_csv(spark, odd_dir, out_dir=scratch))
    assert first == again
    stored = spark.read.parquet(f"{scratch}/survey_from_csv")
    assert stored.count() == len(first)  # a rerun of the same batch replaced itself
    quarantine = spark.read.parquet(f"{scratch}/survey_csv_quarantine").drop("ingest_batch")
    assert rows_of_spark(quarantine.select("file_name", "line_no", "reason", "line")) == \
        rows_of_spark(ing.csv_quarantine_lines(spark, odd_dir))


def test_csv_ingest_stores_each_line_once_when_files_arrive_later(spark, odd_dir, scratch):
    lines = read_table(spark, odd_dir, "survey_csv_lines")
    late = F.xxhash64("file_name") % 3 == 0
    source, table = f"{scratch}/source", f"{scratch}/source/survey_csv_lines.parquet"
    lines.where(~late).write.parquet(table)
    before = ing.ingest_survey_csv(spark, source, out_dir=scratch).count()
    lines.where(late).write.mode("append").parquet(table)
    for _ in range(2):
        found = rows_of_spark(ing.ingest_survey_csv(spark, source, out_dir=scratch))
        assert len(found) > before and found == rows_of_spark(ing.parse_survey_csv(spark, odd_dir))
    quarantine = spark.read.parquet(f"{scratch}/survey_csv_quarantine").select("file_name", "line_no", "reason", "line")
    assert rows_of_spark(quarantine) == rows_of_spark(ing.csv_quarantine_lines(spark, odd_dir))
