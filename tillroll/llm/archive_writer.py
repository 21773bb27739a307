"""Writing crawled pages as ZIP-packaged web archives, each payload only once."""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.web_archives import open_path

RECORD_ID = "urn:page:"


def _record(page_id: int, url: str | None, payload: bytes, original: int | None) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = b"" if original is not None else b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + payload
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{page_id}>",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if original is not None:
        headers["WARC-Refers-To"] = f"<{RECORD_ID}{original}>"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def with_originals(pages: DataFrame) -> DataFrame:
    """Pages (page_id, url, payload) with the `original` that a page repeats, or null.

    Of pages with equal payloads the one with the greatest id is the original. The payloads
    meet by digest only, and a payload that a third of all pages share is joined in parts.
    """
    pages = pages.withColumn("sha", F.unhex(F.sha1("payload")))
    originals = pages.groupBy("sha").agg(F.max("page_id").alias("original"))
    return pages.join(originals, "sha").withColumn(
        "original", F.when(F.col("page_id") != F.col("original"), F.col("original"))
    ).drop("sha")


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """One package per task of (page_id, url, payload, original); returns their paths.

    A page with an original becomes a revisit record, which has no payload of its own.
    Repeated rows become records of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_path(folder)
        system.create_dir(root, recursive=True)
        name, index, offset = f"{uuid.uuid4().hex}.wacz", [], 0
        with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
            with package.open("archive/data.warc.gz", "w", force_zip64=True) as archive:
                for batch in batches:
                    for page_id, url, payload, original in zip(*(batch[c] for c in ("page_id", "url", "payload", "original"))):
                        data = _record(page_id.as_py(), url.as_py(), payload.as_py(), original.as_py())
                        archive.write(data)
                        place = {"filename": "data.warc.gz", "offset": str(offset), "length": str(len(data))}
                        index.append(f"{page_id} 20270101000000 {json.dumps(place)}\n")
                        offset += len(data)
            package.writestr("indexes/index.cdxj", "".join(index))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return pages.mapInArrow(run, "path string")
