"""The operators of this package applied to the stored tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from echotrack.llm import decontaminate, exact, mixing, passages, ranked, render, setjoin, suffixes, toxicity, warc
from echotrack.sources.tables import table_path

# Weights of the sources in the order of their names, repeated to the end.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, with the one that stays."""
    return exact.exact_duplicates(read(spark, data_dir, "documents"))


def weighted_mix(documents: DataFrame, **options) -> DataFrame:
    """All documents mixed at their total size, no source beyond three epochs."""
    sources = documents.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*(F.lit(w) for w in SOURCE_WEIGHTS)), place % len(SOURCE_WEIGHTS))
    return mixing.mix(documents, sources.select("source", weight.alias("weight")), max_epochs=3.0, **options)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return weighted_mix(read(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages and lists the records read back from the archives."""
    records = warc.read_archives(warc.archive_pages(read(spark, data_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page, laid out as a browser shows it."""
    return render.extract_text(read(spark, data_dir, "pages").select("page_id", "url", "html")).drop("html")


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles agree to 90 percent."""
    return setjoin.similar_documents(read(spark, data_dir, "documents"))


# One labelled document in so many is held out to measure the toxicity model.
HELD_OUT = 5


def held_out(id_col: str = "doc_id"):
    return F.crc32(F.col(id_col).cast("string")) % HELD_OUT == 0


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.Model:
    """The model fitted on labelled documents that are not held out."""
    labels = labels.select("doc_id", "toxic").where(~held_out())
    return toxicity.fit(documents.select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, with the words that account for it."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(documents, toxicity_model(documents, read(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their places."""
    return decontaminate.contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def repeated_text_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once strings of 100 bytes that occur earlier are removed."""
    cut = suffixes.remove_repeats(read(spark, data_dir, "documents"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that repeat an earlier one exactly or nearly, with the place of the one that stays."""
    return passages.repeated_passages(read(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked.top_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=20)
