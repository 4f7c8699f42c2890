"""Tokenizer for the delivered CSV dialect: ',' separator, ' as quote, \\ as escape
(other single characters can be given).

Rules:
- A leading byte-order mark is dropped.
- LF or CRLF ends a record outside quotes; a lone CR is text. A final line break does
  not start another record, and an empty line is a record of one empty field.
- A field that begins with ' is quoted until the next ' that is neither escaped nor
  doubled; inside, commas and line breaks are text and '' is one '. Text after the
  closing quote joins the field up to the next ','.
- Anywhere, \\ followed by a character stands for that character.
- A ' inside an unquoted field is text. Nothing is trimmed; an empty field is ''.

This is the per-file helper that Spark runs inside tasks (see ``delivered.py``); the
splitting is sequential within one file because a quote can span lines.
"""

from __future__ import annotations

import re
import sys

from pyspark import cloudpickle

# Ship this module with the tasks that use it, so Python workers need not have the
# package installed (installing it or passing it with --py-files works as well).
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _runs(sep: str, quote: str, escape: str):
    plain = re.compile("[^" + re.escape(sep + escape) + "\\r\\n]+")
    quoted = re.compile("[^" + re.escape(quote + escape) + "]+")
    return plain, quoted


_DEFAULT_RUNS = _runs(",", "'", "\\")


# Where a piece of text starts: at a record start, inside a quoted field, or inside an
# unquoted field (after an escaped line break).
START, QUOTED, FIELD = 0, 1, 2


def scan(text: str, state: int = START, sep: str = ",", quote: str = "'", escape: str = "\\"):
    """Split text that begins in ``state`` into pieces of records.

    Returns (pieces, exit_state). Each piece is (fields, starts_record, ends_record): the
    first piece does not start a record when ``state`` is not START, and the last piece
    does not end one when the text stops inside a record (exit_state is then QUOTED or
    FIELD). A whole file is text that begins at START and whose end closes any record.
    """
    plain_run, quoted_run = _DEFAULT_RUNS if (sep, quote, escape) == (",", "'", "\\") else _runs(sep, quote, escape)
    n = len(text)
    pieces: list = []
    if n == 0:
        return pieces, state
    fields: list[str] = []
    buf: list[str] = []
    starts = state == START
    i = 0
    mode = state
    while True:
        if mode == START and i < n and text[i] == quote:
            i += 1
            mode = QUOTED
        if mode == QUOTED:
            closed = False
            while i < n:
                m = quoted_run.match(text, i)
                if m:
                    buf.append(m.group())
                    i = m.end()
                    continue
                if text[i] == escape:
                    buf.append(text[i + 1] if i + 1 < n else escape)
                    i += 2
                elif i + 1 < n and text[i + 1] == quote:
                    buf.append(quote)
                    i += 2
                else:
                    i += 1
                    closed = True
                    break
            if not closed:
                fields.append("".join(buf))
                pieces.append((fields, starts, False))
                return pieces, QUOTED
        escaped_break = False
        while i < n:
            m = plain_run.match(text, i)
            if m:
                buf.append(m.group())
                i = m.end()
                escaped_break = False
                continue
            c = text[i]
            if c == escape:
                nxt = text[i + 1] if i + 1 < n else escape
                buf.append(nxt)
                escaped_break = nxt == "\n"
                i += 2
            elif c == "\r" and not (i + 1 < n and text[i + 1] == "\n"):
                buf.append(c)
                escaped_break = False
                i += 1
            else:
                break
        fields.append("".join(buf))
        buf = []
        if i >= n:
            if escaped_break:
                pieces.append((fields, starts, False))
                return pieces, FIELD
            pieces.append((fields, starts, True))
            return pieces, START
        if text[i] == sep:
            i += 1
            mode = START
            continue
        i += 2 if text[i] == "\r" else 1
        pieces.append((fields, starts, True))
        fields = []
        starts = True
        mode = START
        if i >= n:
            return pieces, START


def split_records(text: str, sep: str = ",", quote: str = "'", escape: str = "\\") -> list[list[str]]:
    """Split one file's text into records of fields (separator, quote and escape are
    single characters; the defaults are the delivered dialect)."""
    if text.startswith("\ufeff"):
        text = text[1:]
    pieces, _ = scan(text, START, sep, quote, escape)
    return [fields for fields, _, _ in pieces]


def cut_points(text: str, size: int) -> list[int]:
    """Offsets that cut ``text`` into pieces of about ``size`` characters, each cut just
    after a line feed (a piece may be longer when a line is)."""
    cuts = [0]
    n = len(text)
    while cuts[-1] + size < n:
        nl = text.find("\n", cuts[-1] + size - 1)
        if nl < 0 or nl + 1 >= n:
            break
        cuts.append(nl + 1)
    return cuts


def header_positions(header: list[str], columns: list[str]) -> list[int]:
    """Position of each wanted column in a header (exact name, first match), -1 if absent."""
    first: dict[str, int] = {}
    for pos, name in enumerate(header):
        first.setdefault(name, pos)
    return [first.get(c, -1) for c in columns]
