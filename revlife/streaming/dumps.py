"""Convert dump files as they land in a folder into the nested page table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlife.sources.dumps import (
    PAGE_OPEN,
    count_marked_pages,
    mark_page_fragments,
    pages_from_fragments,
    parse_pages,
)
from revlife.streaming.tables import write_batch

_COMPRESSION_SUFFIX = r"\.(gz|bz2|deflate|zst|lz4|snappy)$"


def dump_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Records of newly landed dump files, cut before every ``<page>``.

    The file source remembers every file it has processed in its checkpoint,
    so each file is read once across restarts, and a file that lands again
    under the same name is not read again.
    """
    reader = spark.readStream.option("lineSep", PAGE_OPEN).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.text(folder)
    return raw.select(
        F.regexp_replace(F.col("_metadata.file_name"), _COMPRESSION_SUFFIX, "").alias("source_file"),
        F.col("value").alias("frag"),
    )


def ingest_dump_stream(
    fragments: DataFrame,
    pages_out: str,
    counts_out: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the complete pages of each new file to the page table.

    Page completeness needs no file order, so each micro-batch parses its
    records on its own; cut-off pages are counted per file in a side table.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        marked = mark_page_fragments(batch).cache()
        write_batch(parse_pages(pages_from_fragments(marked)), batch_id, pages_out)
        write_batch(count_marked_pages(marked), batch_id, counts_out)
        marked.unpersist()

    writer = fragments.writeStream.option("checkpointLocation", checkpoint).foreachBatch(commit)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
