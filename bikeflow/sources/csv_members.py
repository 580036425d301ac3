"""Decoding CSV archive members into raw trip rows on the executors.

Each member's uncompressed bytes sit in one row of the member table. Spark's
CSV reader cannot parse a binary column, so members are decoded with
``mapInArrow``: every task streams its members through PyArrow's CSV reader
block by block and hands trip rows back to the JVM as Arrow batches. The text
is decoded a piece at a time, so a large member is never copied whole. Members
of ZIP files in storage are read the same way, straight from the file. Nothing
passes through the driver, a member is the unit of parallelism, and trip
data crosses from Python to the JVM once.

Parsing rules:

* The text is decoded as UTF-8 (invalid bytes are an error) or as
  ISO-8859-1 (one character per byte); a leading UTF-8 byte-order mark is
  dropped first.
* Comma separated, one header row; double quotes enclose fields that may hold
  commas, doubled quotes or line breaks; LF or CRLF ends a line. A CR
  alone is a character like any other.
* Columns are matched to the trip layout by exact header name; a missing
  layout column or a short row is an error, extra columns are ignored.
* Empty fields and the null tokens become null; text stays as written and
  the four coordinates become DOUBLE.
* A header-only member, with or without a final line break, has no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from bikeflow.schemas import COORDINATE_COLUMNS, DECODED_MEMBER_ROWS, NULL_TOKENS, RAW_HISTORY, TRIP_COLUMNS
from bikeflow.sources.zip_archives import member_opener

#: Bytes of a member that are decoded at a time.
PIECE_BYTES = 1 << 20
UTF_8 = "utf-8"
ISO_8859_1 = "iso-8859-1"


def _member_decoder(encoding: str, columns: tuple, coordinates: tuple, null_tokens: tuple, block_size: int, first: int | None, piece: int, open_member=None):
    """Build the per-partition function; it is self-contained so executors need only PyArrow.

    ``open_member`` opens the member of a row of the batch as a binary file; by default it is in ``content``.
    """

    def decode(batches):
        import codecs
        import functools
        import io
        import re

        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.csv as pacsv

        bom = b"\xef\xbb\xbf"
        read_options = pacsv.ReadOptions(use_threads=False, block_size=block_size)
        parse_options = pacsv.ParseOptions(newlines_in_values=True)
        convert_options = pacsv.ConvertOptions(
            column_types={c: pa.string() for c in columns},
            include_columns=list(columns),
            null_values=list(null_tokens),
            strings_can_be_null=True,
            quoted_strings_can_be_null=True,
        )

        def held_in_row(batch, i: int):
            return pa.BufferReader(batch.column("content")[i].as_buffer())

        def pieces_of(opened):
            """The bytes of a member, piece by piece, without a byte-order mark."""
            with opened() as member:
                start = member.read(len(bom))
                data = b"" if start == bom else start
                data += member.read(max(0, piece - len(data)))
                while data:
                    yield data
                    data = member.read(piece)

        def texts(opened, where: str, lone_cr: str | None = None):
            """The text in pieces, none of which ends between CR and LF; the last line gets its line break."""
            decoder, held, at = codecs.getincrementaldecoder(encoding)(), "", 0
            pieces = pieces_of(opened)
            following = next(pieces, b"")
            while following:
                data, following = following, next(pieces, b"")
                last = not following
                try:
                    text = held + decoder.decode(data, last)
                except UnicodeDecodeError as err:
                    raise ValueError(f"{where}: not valid UTF-8 ({err.reason} after byte {at})") from None
                held = "\r" if text.endswith("\r") and not last else ""
                text = text[: len(text) - len(held)]
                if last and not text.endswith("\n"):
                    text += "\n"
                at += len(data)
                yield re.sub(r"\r(?!\n)", lone_cr, text) if lone_cr else text

        class Utf8File(io.RawIOBase):
            """Pieces of text as a file for the parser."""

            def __init__(self, pieces):
                self.pieces, self.rest = pieces, memoryview(b"")

            def readable(self):
                return True

            def readinto(self, buffer):
                while not self.rest:
                    text = next(self.pieces, None)
                    if text is None:
                        return 0
                    self.rest = memoryview(text.encode())
                n = min(len(buffer), len(self.rest))
                buffer[:n], self.rest = self.rest[:n], self.rest[n:]
                return n

        def header_of(pieces) -> set:
            line = io.BufferedReader(Utf8File(pieces)).readline()
            return set(pacsv.read_csv(io.BytesIO(line), read_options=pacsv.ReadOptions(use_threads=False), parse_options=parse_options).column_names)

        def stand_in(opened, where: str) -> str | None:
            """A private-use character that the text lacks, if it has a CR that ends no line; the parser would break lines there."""
            # All of the text is read, so invalid bytes are found before any row is returned.
            if not sum(text.count("\r") - text.count("\r\n") for text in texts(opened, where)):
                return None
            held = {c for text in texts(opened, where) for c in re.findall("[\ue000-\uf8ff]", text)}
            return next(c for c in map(chr, range(0xE000, 0xF900)) if c not in held)

        for batch in batches:
            for i in range(batch.num_rows):
                key = batch.column("object_key")[i].as_py()
                index = batch.column("member_index")[i].as_py()
                where = f"member {index} of {key}"
                opened = functools.partial(open_member or held_in_row, batch, i)
                if next(pieces_of(opened), None) is None:
                    raise ValueError(f"{where}: empty member has no header")
                lone_cr = stand_in(opened, where)
                header = header_of(texts(opened, where, lone_cr))
                missing = [c for c in columns if c not in header]
                if missing:
                    raise ValueError(f"{where}: header lacks columns {missing}")
                try:
                    reader = pacsv.open_csv(
                        io.BufferedReader(Utf8File(texts(opened, where, lone_cr))),
                        read_options=read_options,
                        parse_options=parse_options,
                        convert_options=convert_options,
                    )
                    seen = 0
                    for block in reader:
                        if first is not None:
                            block = block.slice(0, first - seen)
                        n = block.num_rows
                        if n == 0:
                            continue
                        same = pa.array(np.full(n, i, dtype=np.int64))
                        fields = {
                            "object_key": batch.column("object_key").take(same),
                            "member_index": batch.column("member_index").take(same),
                            "record_number": pa.array(np.arange(seen + 1, seen + n + 1, dtype=np.int64)),
                        }
                        for c in columns:
                            col = block.column(c)
                            if lone_cr:
                                col = pc.replace_substring(col, lone_cr, "\r")
                            fields[c] = pc.cast(col, pa.float64()) if c in coordinates else col
                        fields["month"] = batch.column("month").take(same)
                        fields["city"] = batch.column("city").take(same)
                        seen += n
                        yield pa.RecordBatch.from_pydict(fields)
                        if seen == first:
                            break
                except pa.ArrowInvalid as err:
                    raise ValueError(f"{where}: {err}") from None

    return decode


def decode_members(members: DataFrame, encoding: str = ISO_8859_1, block_size: int = 1 << 22, first: int | None = None) -> DataFrame:
    """Trip rows of every member, with object_key, member_index and 1-based record_number.

    ``members`` needs object_key, member_index, month (TIMESTAMP_NTZ), city and
    either content or the path of the member's ZIP file. Records keep their order within a member. With
    ``first``, each member is parsed only as far as its first so many records.
    """
    in_rows = "content" in members.columns
    source = members.select(
        "object_key",
        "member_index",
        "content" if in_rows else "path",
        members["month"].cast("timestamp_ntz").alias("month"),
        "city",
    )
    decoder = _member_decoder(encoding, TRIP_COLUMNS, COORDINATE_COLUMNS, NULL_TOKENS, block_size, first, PIECE_BYTES, None if in_rows else member_opener())
    return source.mapInArrow(decoder, DECODED_MEMBER_ROWS)


def member_trip_rows(members: DataFrame, encoding: str = ISO_8859_1) -> DataFrame:
    """Trip rows of every member in the raw history layout (13 trip columns, month, city)."""
    return decode_members(members, encoding).select(*RAW_HISTORY.fieldNames())
