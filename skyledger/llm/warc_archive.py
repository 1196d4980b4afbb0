"""A content-addressed WARC archive: payloads stored once by digest, record headers stored exactly.

An archive is a folder with two Parquet tables:

``payloads``
    one row per distinct payload: ``digest`` (SHA-256 of the bytes) and ``payload``.
``records``
    one row per record: ``header``, the exact header bytes up to and with the empty
    line, the ``digest`` of the full payload, and whether the record ``holds`` it.

Joining them by digest gives back every WARC record byte for byte.  The digest
of a payload is checked again on every read.

Of records with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with
the largest ``page_id`` is the response and the others are revisits that refer to
it.  Smaller payloads are all responses.  A null payload is empty; a null
``page_id`` or ``url`` leaves its header field empty and sorts below every other.
If a page is repeated, its records are all responses or all revisits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 1000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def _header(revisit: Column) -> Column:
    """The header block of a record; line breaks in an address are percent-encoded."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.encode(F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", _record_id(F.col("page_id"))),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(_PROFILE)),
                                 line("WARC-Refers-To", _record_id(F.col("first_page"))))).otherwise(F.lit("")),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("payload_bytes").cast("string"))),
        F.lit("\r\n")), "UTF-8")


def write_archive(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive in ``folder``."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    facts = rows.select("page_id", "url", F.sha2("payload", 256).alias("digest"), F.sha1("payload").alias("sha1"),
                        F.octet_length("payload").cast("bigint").alias("payload_bytes"))
    # Rows of digests, not payloads, are grouped; equal ones are combined before they are sent.
    owners = facts.groupBy("digest").agg(F.max("page_id").alias("first_page"), F.count(F.lit(1)).alias("copies"))
    shared = owners.filter("copies > 1").select(F.col("digest").alias("_digest"), "first_page")
    revisit = F.coalesce((F.col("payload_bytes") >= revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_page"))
                         & F.col("_digest").isNotNull(), F.lit(False))
    (facts.join(shared, F.col("digest") == F.col("_digest"), "left")
     .select(_header(revisit).alias("header"), "digest", (~revisit).alias("holds"))
     .write.parquet(f"{folder}/records"))
    # Page and digest together are the key, so a payload with very many copies is not sent to one task.
    page = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    stored = rows.select(F.sha2("payload", 256).alias("digest"), page("page_id").alias("page"), "payload")
    (stored.join(owners.select("digest", page("first_page").alias("page")), ["digest", "page"])
     .groupBy("digest", "page").agg(F.first("payload").alias("payload")).drop("page")
     .write.parquet(f"{folder}/payloads"))


def _checked(value: Column) -> Column:
    return F.when(F.sha2("payload", 256) == F.col("digest"), value) \
        .otherwise(F.raise_error(F.concat(F.lit("payload does not match its digest "), "digest")))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: ``header``, ``digest``, ``holds`` and ``payload``, the full payload also of revisits.

    Stops if a stored payload does not match its digest or is missing.
    """
    stored = spark.read.parquet(f"{folder}/payloads").select(F.col("digest").alias("_digest"), _checked(F.col("payload")).alias("payload"))
    records = spark.read.parquet(f"{folder}/records")
    payload = F.when(F.col("_digest").isNull(), F.raise_error(F.concat(F.lit("no payload for "), "digest")).cast("binary")) \
        .otherwise(F.col("payload"))
    return records.join(stored, F.col("digest") == F.col("_digest"), "left").select("header", "digest", "holds", payload.alias("payload"))


def warc_records(archive: DataFrame) -> DataFrame:
    """The exact bytes of each WARC record (``record``): header, payload unless it is a revisit, and two line ends."""
    body = F.when(F.col("holds"), F.col("payload")).otherwise(F.lit(b""))
    return archive.select(F.concat("header", body, F.lit(b"\r\n\r\n")).alias("record"))


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """What each record says of itself, with the size and SHA-1 of its full payload as stored.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and, for revisits, the ``page_id`` in
    ``refers_to``.  Payloads are checked and measured where they lie; only their sizes and digests are joined.
    """
    header = F.decode("header", "UTF-8")

    def field(name: str, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(header, f"\r\n{name}: {pattern}\r\n", 1), F.lit(""))

    stored = spark.read.parquet(f"{folder}/payloads").select(
        F.col("digest").alias("_digest"), _checked(F.octet_length("payload").cast("bigint")).alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"))
    return (spark.read.parquet(f"{folder}/records").join(stored, F.col("digest") == F.col("_digest"), "left")
            .select(field("WARC-Record-ID", "<urn:page:([^>]*)>").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest",
                    field("WARC-Type", "([a-z]+)").alias("record_type"),
                    field("WARC-Refers-To", "<urn:page:([^>]*)>").cast("bigint").alias("refers_to")))
