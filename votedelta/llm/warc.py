"""Web captures as WARC archives: writing them and assembling them again.

A capture is a request, a response or revisit, and a metadata record.  The
request and the metadata name the response as concurrent; readers join the
records on that identifier into one nested row.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votedelta.llm.tables import stored
from votedelta.session import shared_dir, ship_package

VERSION = "WARC/1.1\r\n"
#: What the version lines of all readable records begin with; a digit follows.
ANY_VERSION = "WARC/1."
GAP = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD = ("record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
          "payload_digest string, content binary")
_FIELDS = ["warc-type", "warc-record-id", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-payload-digest"]


def base32_sha1(binary: str) -> str:
    """SQL for the SHA-1 digest of a binary expression in base 32."""
    digits = ", ".join(f"lpad(conv(substring(_d, {a}, {n}), 16, 32), {n * 4 // 5}, '0')" for a, n in ((1, 15), (16, 15), (31, 10)))
    return (f"transform(array(sha1({binary})), _d -> translate(concat({digits}), "
            "'0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'))[0]")


def write_archive(pages: DataFrame, path: str | None = None) -> str:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files; return their folder.

    Of pages with equal payloads, those with the largest id are stored in full
    and the others as revisits that refer to it.  A null html is an empty
    payload.  A null url gives no target, and a url with control characters is
    percent-encoded.  Requests ask for the url's path, and all records carry the
    time of writing.  An empty table gives an archive without records.
    """
    digest = pages.selectExpr("page_id", "url", "coalesce(html, '') as html").withColumn("digest", F.expr(base32_sha1("cast(html as binary)")))
    copies = stored(digest.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    head = "concat('{0}WARC-Type: {1}\\r\\nWARC-Record-ID: <urn:{2}:', page, '>\\r\\nWARC-Date: ', written, '\\r\\n'".format(VERSION.replace("\r\n", "\\r\\n"), "{0}", "{1}")
    concurrent = "'WARC-Concurrent-To: <urn:page:', page, '>\\r\\n'"
    http = HTTP.replace("\r\n", "\\r\\n")
    rows = digest.join(copies, "digest", "left").selectExpr(
        "html", "digest", "coalesce(string(page_id), '') as page", "string(original) as original",
        "coalesce(original <> page_id, false) as again",
        "date_format(convert_timezone('UTC', localtimestamp()), \"yyyy-MM-dd'T'HH:mm:ss'Z'\") as written",
        "if(url rlike '[\\\\x00-\\\\x20]', url_encode(url), url) as uri",
    ).selectExpr(
        "*", "coalesce(concat('WARC-Target-URI: ', uri, '\\r\\n'), '') as target",
        "coalesce(regexp_extract(uri, '^[^:/?#]+://([^/?#]*)', 1), '') as host",
        "coalesce(regexp_extract(uri, '^[^:/?#]+://[^/?#]*/?([^#]*)', 1), '') as asked",
    ).selectExpr(
        "*", "concat('GET /', asked, ' HTTP/1.1\\r\\nHost: ', host, '\\r\\n\\r\\n') as get",
    ).selectExpr(
        f"{head.format('request', 'request')}, {concurrent}, target, 'Content-Type: application/http; msgtype=request\\r\\nContent-Length: ', octet_length(get), '\\r\\n\\r\\n', get) as request",
        f"""if(again,
            {head.format('revisit', 'page')}, target, 'WARC-Refers-To: <urn:page:', original, '>\\r\\nWARC-Payload-Digest: sha1:', digest,
                '\\r\\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\\r\\nContent-Length: 0\\r\\n\\r\\n'),
            {head.format('response', 'page')}, target, 'WARC-Payload-Digest: sha1:', digest,
                '\\r\\nContent-Type: application/http; msgtype=response\\r\\nContent-Length: ', octet_length(html) + {len(HTTP)}, '\\r\\n\\r\\n{http}', html)) as main""",
        "concat('payload-bytes: ', octet_length(html), '\\r\\n') as fields", "page", "written",
    )
    records = rows.selectExpr(
        f"""concat(request, '\\r\\n\\r\\n', main, '\\r\\n\\r\\n', {head.format('metadata', 'metadata')}, {concurrent},
            'Content-Type: application/warc-fields\\r\\nContent-Length: ', length(fields), '\\r\\n\\r\\n', fields)) as value""")
    path = path or f"{shared_dir(pages.sparkSession)}/warc-{uuid.uuid4().hex}"
    records.write.option("lineSep", GAP).option("compression", "gzip").text(path)
    return path


def _record(piece: bytes) -> tuple[list[str | None], bytearray, int] | None:
    """Header fields, the content so far and its full length, of what follows
    ``ANY_VERSION``."""
    head, gap, body = piece.partition(GAP.encode())
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    if not gap or not fields.get("content-length", "").isdigit():
        return None
    return [fields.get(name) for name in _FIELDS], bytearray(body), int(fields["content-length"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of WARC files, gzipped or not, of the versions 1.0 and
    1.1: identifiers, payload digest and the whole ``content``, whatever its bytes.

    A file is read as a stream of the pieces between version marks.  Content
    that holds such a mark itself is put together again by its stated length.
    Pieces without a stated length are no records and left out.
    """
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_record = None
        for batch in batches:
            out = []
            for piece in batch.column(0).to_pylist():
                if open_record:
                    open_record[1].extend(ANY_VERSION.encode() + piece)
                else:
                    open_record = _record(piece)
                if open_record and len(open_record[1]) >= open_record[2]:
                    fields, content, length = open_record
                    out.append([*fields, bytes(content[:length])])
                    open_record = None
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in out], pa.binary() if k == 6 else pa.string()) for k in range(7)],
                names=[f.split()[0] for f in RECORD.split(", ")])

    return spark.read.option("lineSep", ANY_VERSION).text(path).selectExpr("cast(value as binary) as value").mapInArrow(run, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``record_id``, ``record_type``, ``refers_to``,
    ``target_uri``, ``payload_digest``, ``payload`` and the nested ``request``
    and ``metadata`` contents (null where the archive has none).

    Records join through their concurrent-to identifier.  Of several requests or
    metadata records of a capture, the one with the largest identifier is taken.
    """
    others = records.where("record_type in ('request', 'metadata') and concurrent_to is not null").groupBy("concurrent_to").agg(*(
        F.expr(f"max(struct(record_id, content)) filter (where record_type = '{kind}')").alias(kind) for kind in ("request", "metadata")))
    main = records.where("record_type in ('response', 'revisit')").drop("concurrent_to")
    payload = "if(record_type = 'response', substring(content, locate('\\r\\n\\r\\n', content) + 4), null) as payload"
    return main.selectExpr("record_id", "record_type", "refers_to", "target_uri",
                           "substring_index(payload_digest, ':', -1) as payload_digest", payload).join(
        others.withColumnRenamed("concurrent_to", "record_id"), "record_id", "left")
