"""Test data builders and fault injection helpers shared across test modules."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from lakesteward.sources.warehouse import Table, TableWrite

NOW = datetime(2026, 3, 1)


def ago(**period: float) -> datetime:
    return NOW - timedelta(**period)


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


class SimulatedCrash(BaseException):
    """Simulate a process crash. Extends BaseException to bypass a job's exception handlers."""


@contextmanager
def failing_writes(
    chosen: Callable[[str, TableWrite], bool], error: type[BaseException] = OSError
) -> Iterator[None]:
    """Raise `error` for writes matching `chosen(table_name, write)`, after the rows are written but before commit."""
    original_finish = Table._finish

    def finish_or_fail(table: Table, write: TableWrite, marker: dict) -> None:
        if chosen(table.folder.uri.rpartition("/")[2], write):
            raise error
        original_finish(table, write, marker)

    with patch.object(Table, "_finish", finish_or_fail):
        yield


@contextmanager
def killed_while_writing(table_name: str) -> Iterator[None]:
    """Inject a crash into the first write to `table_name` and assert that the block raises it."""
    with pytest.raises(SimulatedCrash), failing_writes(
        lambda name, _: name == table_name, SimulatedCrash
    ):
        yield


def read_files_recursively(root: str | Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def build_text_commands(*lines: str) -> bytes:
    """Build PDF content stream commands that render each line of text."""
    escaped = (
        line.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)")
        for line in lines
    )
    return (
        "BT /F1 10 Tf " + " ".join(f"({line}) Tj T*" for line in escaped) + " ET"
    ).encode("cp1252")


def build_pdf_stream(commands: bytes, compress: bool = False) -> bytes:
    data, options = (
        (zlib.compress(commands), b"/Filter/FlateDecode")
        if compress
        else (commands, b"")
    )
    return b"<</Length %d%s>>\nstream\n%s\nendstream" % (len(data), options, data)


def build_pdf_from_objects(objects: Mapping[int, bytes]) -> bytes:
    """Build a PDF with the catalog as object 1 and the page tree root as object 2."""
    content, offsets = b"%PDF-1.4\n", {}
    for object_number, body in {1: b"<</Type/Catalog/Pages 2 0 R>>", **objects}.items():
        offsets[object_number] = len(content)
        content += b"%d 0 obj\n%s\nendobj\n" % (object_number, body)
    xref_table = b"".join(
        b"%d 1\n%010d 00000 n \n" % entry for entry in sorted(offsets.items())
    )
    trailer = b"trailer\n<</Size %d/Root 1 0 R>>\nstartxref\n%d\n%%%%EOF\n" % (
        max(offsets) + 1,
        len(content),
    )
    return content + b"xref\n0 1\n0000000000 65535 f \n" + xref_table + trailer


def pdf(*pages: bytes, compress: bool = False) -> bytes:
    """Build a PDF with one page per content stream."""
    page_refs = b" ".join(b"%d 0 R" % (3 + 2 * index) for index in range(len(pages)))
    objects = {2: b"<</Type/Pages/Kids[%s]/Count %d>>" % (page_refs, len(pages))}
    for index, commands in enumerate(pages):
        objects[3 + 2 * index] = b"<</Type/Page/Parent 2 0 R/Contents %d 0 R>>" % (
            4 + 2 * index
        )
        objects[4 + 2 * index] = build_pdf_stream(commands, compress)
    return build_pdf_from_objects(objects)
