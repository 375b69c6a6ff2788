"""Detect an XML file's encoding from its leading bytes, following Appendix F of XML 1.0."""

import codecs
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import SparkSession

from telltale.plans.files import FileStore
from telltale.sources.lines import BYTE_ORDER_MARK

HEAD_BYTES = 512
MAX_PARALLEL_READS = 32
# Detection order matters: the UTF-16LE BOM is a prefix of the UTF-32LE BOM.
WIDE_ENCODINGS = ("utf-32-le", "utf-32-be", "utf-16-le", "utf-16-be")
ENCODING_DECLARATION_PATTERN = re.compile(
    r"""\ufeff?<\?xml\s[^>]*?\bencoding\s*=\s*["']([^"']*)["']"""
)


def detect_encoding(head: bytes) -> tuple[str, str | None]:
    """Return the codec detected from a file's leading bytes, and an error message or None.

    If the declared encoding is unknown or contradicts the bytes, the encoding inferred from the bytes is used.
    """
    wide_matches = [
        name
        for name in WIDE_ENCODINGS
        if head.startswith((BYTE_ORDER_MARK.encode(name), "<".encode(name)))
    ]
    inferred_codec = wide_matches[0] if wide_matches else "utf-8"
    declaration = ENCODING_DECLARATION_PATTERN.match(
        head.decode(inferred_codec, "replace")
    )
    if not declaration:
        return inferred_codec, None if head else "it is empty"
    try:
        declared_codec = codecs.lookup(declaration[1]).name
        is_ascii_compatible = "<?xml".encode(declared_codec) == b"<?xml"
    except (LookupError, ValueError):
        return inferred_codec, f"it declares the unknown encoding {declaration[1]!r}"
    if declared_codec in (
        inferred_codec,
        inferred_codec.removesuffix("-le").removesuffix("-be"),
    ):
        return inferred_codec, None
    if is_ascii_compatible and head.startswith(b"<?xml"):
        return declared_codec, None
    return (
        inferred_codec,
        f"it isn't written in the encoding {declaration[1]!r} that it declares",
    )


def group_files_by_encoding(
    spark: SparkSession, paths: Sequence[str], strict: bool
) -> dict[str, list[str]]:
    """Recursively list files and group them by codec. If ``strict``, raise on an empty file or invalid declaration."""
    files = sorted(
        map(
            unquote, spark.read.text(list(paths), recursiveFileLookup=True).inputFiles()
        )
    )
    stores = {
        folder: FileStore(spark, folder) for folder in set(map(_parent_dir, files))
    }
    files_by_codec = defaultdict(list)
    with ThreadPoolExecutor(MAX_PARALLEL_READS) as pool:
        results = pool.map(
            lambda file: detect_encoding(
                stores[_parent_dir(file)].head(file, HEAD_BYTES)
            ),
            files,
        )
        for file, (codec, error) in zip(files, results):
            if error and strict:
                raise ValueError(f"{file} is ill-formed: {error}")
            files_by_codec[codec].append(file)
    return files_by_codec


def _parent_dir(file: str) -> str:
    return file[: file.rindex("/") + 1]
