"""WARC archives in which repeated payloads are stored once.

Short headers are shuffled to find repeats.  The record with the smallest page
id of each payload is written in full as a response; the others become revisit
records that refer to it.

All records of a run name it in their first field.  As the name is new and
random, no payload holds it, so archives can be cut there: tasks read a file of
any size in parts, one record at a time.
"""

from __future__ import annotations

import uuid
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuecast.llm.storage import small_side, stored
from valuecast.session import work_dir

_PAGE = "urn:page:"
_VERSION = "WARC/1.1\r\n"
_RUN = "WARC-Warcinfo-ID: "
_END = "\r\n\r\n"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest as archives write it: 32 characters of base 32."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, start, 10), 16, 32), 8, "0")
             for start in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789" + ascii_uppercase[:22],
                       ascii_uppercase + "234567")


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``digest`` and ``original`` to ``pages``: the smallest ``page_id``
    among the rows with an equal payload of at least ``least_bytes``, or null
    for a row that is itself the original, has a smaller payload or no id."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html")))
    first = (rows.where(F.octet_length("html") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("original"), F.count("*").alias("times"))
             .where("times > 1").drop("times"))
    # Unless there are very many repeated payloads, pages stay where they are.
    first = small_side(stored(first, "repeated"))
    repeats = F.when(F.col("page_id") != F.col("original"), F.col("original"))
    return rows.join(first, "digest", "left").withColumn("original", repeats)


def _record(now: str, run: str) -> Column:
    """One record with a fresh header; the writer adds the two closing line ends."""
    revisit = F.col("original").isNotNull()
    name = lambda page: F.concat(F.lit(f"<{_PAGE}"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value)
    block = F.when(revisit, "").otherwise(F.col("html"))
    target = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "")
    return F.concat(F.concat_ws(
        "\r\n", F.lit(f"{_VERSION}{_RUN}{run}"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name(F.col("page_id"))), line("WARC-Date", F.lit(now)),
        line("WARC-Target-URI", target), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, line("WARC-Refers-To", name(F.col("original")))),
        F.when(revisit, line("WARC-Profile", F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.octet_length(block).cast("string"))), F.lit(_END), block)


def write_archives(pages: DataFrame, path: str, now: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archive files below
    ``path``, each payload of at least ``least_bytes`` once.  ``now`` is the
    date in the records' headers.

    A null payload is empty.  Rows that repeat the smallest ``page_id`` of a
    payload are responses too, and so are rows without an id."""
    run = f"<{uuid.uuid4().urn}>"
    (resolve_revisits(pages, least_bytes).select(_record(now, run).alias("value")).write
     .option("lineSep", _END).text(path))


def _field(name: str) -> Column:
    """A field of the header, null if it isn't there."""
    return F.nullif(F.regexp_extract("head", rf"(?:^|\r\n){name}: ([^\r]*)", 1), F.lit(""))


def _page(name: str) -> Column:
    return F.nullif(F.regexp_extract(_field(name), f"<{_PAGE}(.*)>", 1), F.lit("")).cast("long")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records that one run of :func:`write_archives` left below ``path``:
    ``page_id``, ``record_type``, ``refers_to``, ``digest`` as the header states
    it, and of the payload itself ``payload`` and ``payload_bytes`` (null for
    revisits).  A payload that doesn't match its digest or length raises an error."""
    lines = spark.read.option("lineSep", "\r\n").text(path)
    # A file's first header comes before any payload that looks like one.
    run = lines.where(F.col("_metadata.file_block_start") == 0).where(F.col("value").startswith(_RUN)).first()
    # Each part holds a record from its second field on, then the start of the next one.
    parts = (spark.read.option("lineSep", f"{run['value'] if run else _RUN}\r\n").text(path)
             .where(F.col("value") != _VERSION)
             .select(F.col("value").cast("binary").alias("value"), F.substring_index("value", _END, 1).alias("head")))
    size = _field("Content-Length").cast("int")
    records = parts.select(
        _page("WARC-Record-ID").alias("page_id"), _field("WARC-Type").alias("record_type"),
        _page("WARC-Refers-To").alias("refers_to"), F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
        size.alias("size"), F.substr("value", F.octet_length("head") + len(_END) + 1, size).alias("block"))
    whole = (F.octet_length("block") == F.col("size")) & (base32_sha1(F.col("block")) == F.col("digest"))
    wrong = F.concat(F.lit("a payload doesn't match its digest: page "), F.coalesce(F.col("page_id").cast("string"), F.lit("without id")))
    payload = F.when(whole, F.col("block").cast("string")).otherwise(F.raise_error(wrong))
    return (records.withColumn("payload", F.when(F.col("record_type") == "response", payload))
            .select("page_id", "record_type", "refers_to", "digest", "payload",
                    F.octet_length("payload").cast("long").alias("payload_bytes")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives, read them back, and return each record with
    the size of its payload, which a revisit takes from its response."""
    path = f"{work_dir(spark, 'archives')}"
    now = spark.sql("select date_format(now(), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")").first()[0]
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path, now)
    records = read_archives(spark, path).drop("payload")
    sizes = (records.where("record_type = 'response' and page_id is not null")
             .groupBy(F.col("page_id").alias("refers_to"), "digest")
             .agg(F.max("payload_bytes").alias("bytes")))
    return (records.join(sizes, ["refers_to", "digest"], "left")
            .select("page_id", F.coalesce("payload_bytes", "bytes").alias("payload_bytes"),
                    F.col("digest").alias("payload_digest"), "record_type", "refers_to"))
