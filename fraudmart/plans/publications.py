"""What changes from one edition of the bank's published texts to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.operators.sequences import Sequencing, with_lags
from fraudmart.plans.storage import stored
from fraudmart.sources.tables import read_table

MONTH = 30 * 86400


def paragraphs(text: Column) -> Column:
    """The distinct non-empty lines of a text; none for NULL."""
    return F.array_distinct(F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line != ""))


def edition_changes(editions: DataFrame, seq: Sequencing | None = None) -> DataFrame:
    """Paragraphs that an edition adds to or removes from the one before it.

    An edition's fingerprint is the set of its paragraphs' SHA-256 digests.
    Fingerprints are stored and compared; texts are read again only for the
    paragraphs that differ.  Editions follow each other by date, then id.
    """
    prints = stored(editions.select("document_id", "edition_id", "edition_date", F.col("edition_date").cast("timestamp_ntz").alias("_time"),
                                    F.transform(paragraphs(F.col("text")), lambda p: F.unhex(F.sha2(p, 256))).alias("print")), "fingerprints")
    seq = seq or Sequencing(key="document_id", order=("_time", "edition_id"), time_col="_time", chunk_seconds=MONTH)
    compared = with_lags(prints, seq, {"_before": ("edition_id", 1), "_old": ("print", 1)}).filter(F.col("_before").isNotNull())
    side = lambda change, holder, digests: F.struct(F.lit(change).alias("change"), F.col(holder).alias("holder"), digests.alias("digests"))
    changes = (compared.select("document_id", "edition_id", "edition_date", F.inline(F.array(
        side("added", "edition_id", F.array_except("print", "_old")), side("removed", "_before", F.array_except("_old", "print")))))
        .withColumn("digest", F.explode("digests")).drop("digests"))
    texts = (editions.select(F.col("edition_id").alias("holder"), F.explode(paragraphs(F.col("text"))).alias("paragraph"))
             .withColumn("digest", F.unhex(F.sha2("paragraph", 256))))
    return changes.join(texts, ["holder", "digest"]).select("document_id", "edition_id", "edition_date", "change", "paragraph")


def document_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per new edition of every published text, the paragraphs added and removed since the edition before."""
    return edition_changes(read_table(spark, folder, "document_edition"))
