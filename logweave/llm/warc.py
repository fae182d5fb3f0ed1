"""Web archives written as sorted, size-limited files that come out the same on every run.

Records are range-sorted by key over shards whose bounds depend on the data alone. Each task streams its
shard into gzip members, rolls to a new file when the compressed size is reached, and writes under a
temporary name. The manifest lists the files of the task attempts that succeeded; those are renamed into
place, and only then is the manifest published. A lost executor leaves nothing but unlisted files.

The folder must be one that both Spark and pyarrow can write, such as a shared mount or an object store.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import re
import uuid
from itertools import islice
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import store
from logweave.session import new_work_dir

FILE_BYTES = 1 << 30  # roll to a new file beyond this compressed size
REVISIT_BYTES = 1000  # equal payloads of at least this size are stored once
CRAWL_DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "name string, temporary string, records bigint, bytes bigint, sha1 string, first_key string, last_key string"
RECORDS = "key string, url string, record_type string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"


def _record_id(key: str, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{key} {digest}')}>"


def _base32(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def format_record(key: str, url: str | None, payload: bytes, refers_to: str | None, revisit: bool) -> bytes:
    """One record as a gzip member. A revisit keeps the payload's headers and digest but not its bytes."""
    sha1 = hashlib.sha1(payload).digest()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if revisit else payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(key, sha1.hex()),
        "WARC-Date": CRAWL_DATE,
        "WARC-Target-URI": None if url is None else quote(url, safe=";/?:@&=+$,#[]!*'()%~"),
        "WARC-Payload-Digest": _base32(sha1),
        "WARC-Block-Digest": _base32(hashlib.sha1(block).digest()),
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": _record_id(refers_to or "", sha1.hex()) if revisit else None,
        "X-Record-Key": key,
        "X-Refers-To-Key": refers_to if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def shard_bounds(facts: DataFrame) -> tuple[int, np.ndarray]:
    """(number of shards, keys that open the later ones), from sizes and a hash-chosen sample of keys.

    Shards grow in number and in size as the root of the input: 16 for 256 MB, 10,000 for 100 TB. The
    sample only places the bounds; about 50 keys a shard reach the driver.
    """
    total, rows = facts.agg(F.coalesce(F.sum("payload_bytes"), F.lit(0)), F.count("key")).first()
    shards = max(1, math.ceil(math.sqrt(total / (1 << 20))))
    every = max(1, rows // (50 * shards))
    keys = [r[0] for r in facts.where(f"key IS NOT NULL AND pmod(xxhash64(key), {every}) = 0").select("key").collect()]
    keys.sort()
    return shards, np.array([keys[len(keys) * i // shards] for i in range(1, shards)] if keys else [])


def write_archives(df: DataFrame, folder: str, key_col: str, url_col: str, payload_col: str,
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per row and return the published manifest.

    Of rows with equal payloads of REVISIT_BYTES or more, the one with the largest key holds the payload
    and the others refer to it. NULL payloads are empty; NULL keys and URLs are kept as missing headers.
    """
    rows = df.select(F.col(key_col).alias("key"), F.col(url_col).alias("url"),
                     F.expr(f"cast(coalesce(`{payload_col}`, '') AS binary)").alias("payload"))
    facts = store(rows.selectExpr("key", "sha1(payload) AS digest", "cast(length(payload) AS bigint) AS payload_bytes"), "warc-facts")
    holders = (facts.where(f"payload_bytes >= {REVISIT_BYTES}").groupBy("digest")
               .agg(F.max("key").alias("holder"), F.count("*").alias("n")).where("n > 1"))
    revisits = facts.join(holders, "digest").where("NOT key <=> holder").select("key", "digest", "holder").distinct()
    shards, bounds = shard_bounds(facts)

    @F.pandas_udf("int")
    def shard_of(key: pd.Series) -> pd.Series:
        shard = np.zeros(len(key), "int32")
        known = key.notna().to_numpy()
        shard[known] = np.searchsorted(bounds, key[known].to_numpy(bounds.dtype), "right")
        return pd.Series(shard)

    # A revisit note sorts right before the record it is about, so one pass over a shard sees both.
    notes = revisits.selectExpr("key", "digest", "0 AS is_record", "cast(holder AS string) AS holder",
                                "cast(null AS string) AS url", "cast(null AS binary) AS payload")
    records = rows.selectExpr("key", "sha1(payload) AS digest", "1 AS is_record", "cast(null AS string) AS holder", "url", "payload")
    sharded = (notes.unionByName(records).withColumn("shard", shard_of("key")).repartitionById(shards, "shard")
               .sortWithinPartitions("key", "digest", "is_record", "url").withColumn("key", F.expr("cast(key AS string)")))
    written = store(sharded.mapInPandas(_shard_writer(folder, file_bytes), MANIFEST), "warc-written")
    written.repartition(shards).mapInPandas(_committer(folder), "name string").write.format("noop").mode("overwrite").save()
    written.drop("temporary").write.parquet(f"{folder}/manifest")
    return df.sparkSession.read.parquet(f"{folder}/manifest")


def _shard_writer(folder: str, file_bytes: int):
    def write(frames):
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(folder)
        attempt = f"{root}/_temporary-{uuid.uuid4().hex}"
        system.create_dir(attempt)
        done, out, last, holder = [], None, None, None
        for frame in frames:
            for key, digest, is_record, note, url, payload, shard in frame.itertuples(index=False):
                key = "" if key is None or key != key else str(key)
                if not is_record:
                    last, holder = (key, digest), note
                    continue
                again = last == (key, digest)
                revisit = again and len(payload) >= REVISIT_BYTES
                refers_to = (holder if holder is not None else key) if revisit else None
                if not again:
                    last, holder = (key, digest), None
                if out is None:
                    name = f"shard-{shard:06d}-{len(done):05d}.warc.gz"
                    out = {"name": name, "temporary": f"{attempt}/{name}", "records": 0, "bytes": 0,
                           "sha1": hashlib.sha1(), "first_key": key, "stream": system.open_output_stream(f"{attempt}/{name}", compression=None)}
                data = format_record(key, url, bytes(payload), refers_to, revisit)
                out["stream"].write(data)
                out["sha1"].update(data)
                out |= {"records": out["records"] + 1, "bytes": out["bytes"] + len(data), "last_key": key}
                if out["bytes"] >= file_bytes:
                    done, out = [*done, _closed(out)], None
        if out:
            done.append(_closed(out))
        yield pd.DataFrame(done, columns=[c.split()[0] for c in MANIFEST.split(", ")])

    return write


def _closed(out: dict) -> dict:
    out.pop("stream").close()
    return out | {"sha1": out["sha1"].hexdigest()}


def _committer(folder: str):
    def commit(frames):
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(folder)
        for frame in frames:
            for name, temporary in zip(frame["name"], frame["temporary"]):
                # A retried task finds its earlier renames done.
                if system.get_file_info(temporary).type != fs.FileType.NotFound:
                    system.move(temporary, f"{root}/{name}")
            yield frame[["name"]]

    return commit


def read_archives(manifest: DataFrame, folder: str, payloads: bool = False) -> DataFrame:
    """The records of all listed files; digests and lengths are checked against what was read."""
    def read(frames):
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(folder)
        for frame in frames:
            for name in frame["name"]:
                with system.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    records = parse_records(stream, payloads)
                    while chunk := list(islice(records, 1000)):
                        yield pd.DataFrame(chunk, columns=[c.split()[0] for c in RECORDS.split(", ")])

    files = manifest.count()
    return manifest.select("name").repartition(max(1, files)).mapInPandas(read, RECORDS)


def parse_records(stream, payloads: bool = False):
    """Records of an open archive as tuples in the order of RECORDS."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        head, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        sha1 = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
        if headers["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).digest() != sha1):
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        yield (headers["X-Record-Key"] or None, headers.get("WARC-Target-URI"), headers["WARC-Type"],
               headers.get("X-Refers-To-Key") or None, sha1.hex(), size, payload if payloads else None)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list what each record holds."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    folder = new_work_dir(spark, "warc")
    manifest = write_archives(pages, folder, "page_id", "url", "html")
    return read_archives(manifest, folder).selectExpr(
        "cast(key AS bigint) AS page_id", "payload_bytes", "payload_digest", "record_type",
        "cast(refers_to AS bigint) AS refers_to", "url")
