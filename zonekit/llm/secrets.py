"""Secrets in texts: known key formats, and strings that do not compress.

Known formats are found by pattern.  Other credentials are random, so they cost
many bytes even for a compressor that has already seen the surrounding text and
a dictionary of common identifiers.  A string beside a word such as "key" or
"auth" is reported when its marginal compressed size is close to its length.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column

from zonekit.llm.columns import arrow_column

ASSIGNMENT = re.compile(
    r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED = 8
#: Order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")

#: Strings that may be credentials of an unknown format: letters and digits mixed, of any length.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}=*")
#: A name made of words and short numbers that has a value right after it.
ASSIGNED_NAME = re.compile(r"_*(?:[A-Za-z]+[0-9]{0,3}|[0-9]{1,3})(?:[_-]+(?:[A-Za-z]+[0-9]{0,3}|[0-9]{1,3}))*=(?=[A-Za-z0-9+/_-])")
SENSITIVE = re.compile(r"key|secret|token|passw|pwd|auth|credential|bearer|private|signature", re.IGNORECASE | re.ASCII)
#: Characters on each side in which a sensitive word is sought and that prime the compressor.
NEARBY = 60
#: Marginal compressed bytes for each character from which a string is random.
MIN_NOVELTY = 0.6
#: Identifiers and phrases of source code and settings, the most common last.
IDENTIFIERS = (
    b"access_key_id secret_access_key client_secret client_id private_key public_key signature credential "
    b"authorization: bearer x-api-key database_url connection_string username password passwd "
    b"abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 00000000 xxxxxxxx example changeme "
    b"https://www. http:// .com .org /index.html function return import from class self. const static void "
    b"config settings environment default value name type id version token secret api_key "
)


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the known formats, by start and then by kind."""
    spans = [(*m.span(), "assign") for m in ASSIGNMENT.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def novelty(text: str, start: int, end: int, compress) -> float:
    """Compressed bytes that ``text[start:end]`` adds to its surroundings, for each character."""
    around = (text[max(0, start - NEARBY) : start] + text[end : end + NEARBY]).encode()
    return (len(compress(around + text[start:end].encode())) - len(compress(around))) / (end - start)


def novel_spans(text: str, known: list[tuple[int, int, str]], compress) -> list[tuple[int, int, str]]:
    """Random strings beside a sensitive word that no known span touches.

    A string with only white space between it and a reported one shares its
    context, so all full lines of a key block are reported.
    """
    if not SENSITIVE.search(text):
        return []
    found, passed, reach = [], 0, 0
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        while passed < len(known) and known[passed][0] < end:
            reach = max(reach, known[passed][1])
            passed += 1
        if reach > start or ASSIGNED_NAME.match(text, start):
            continue
        around = text[max(0, start - NEARBY) : start], text[end : end + NEARBY]
        carried = found and start - found[-1][1] <= NEARBY and text[found[-1][1] : start].isspace()
        if (carried or any(map(SENSITIVE.search, around))) and novelty(text, start, end, compress) >= MIN_NOVELTY:
            found.append((start, end, "novel"))
    return found


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def _spans(texts: pa.Array) -> pa.Array:
    dictionary = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compress = zstandard.ZstdCompressor(level=3, dict_data=dictionary).compress
    rows = []
    for value in texts:
        text = value.as_py() or ""
        known = known_spans(text)
        spans = sorted(known + novel_spans(text, known, compress), key=lambda s: (s[0], KINDS.index(s[2])))
        rows.append([{"kind": kind, "start": start, "end": end} for start, end, kind in spans])
    return pa.array(rows, pa.list_(_SPAN))


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end) of secrets in a text column, by start and then by kind.

    Positions count code points, ``end`` is exclusive.  Kinds are ``assign`` (a
    value given to a password, secret, token or API key), ``access`` (access key
    ids), ``hex`` (long hexadecimal strings) and ``novel`` (incompressible
    strings in a sensitive context).  A null or empty text has no spans.
    """
    return arrow_column(_spans, pa.list_(_SPAN))(text)
