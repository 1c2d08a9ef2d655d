"""Find secrets in texts: known forms, and strings that are new to everything around them.

Known forms are assignments to names such as ``password``, cloud access keys and
long hexadecimal runs. Beyond these, a string in a sensitive context is measured
by its marginal compressed size: zstandard is primed with a dictionary of common
identifiers and the text around the string. Names, paths and repeated words cost
a few bytes then, while key material needs as many as any random string of the
same alphabet and length.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
NAME = re.compile(r".*=(?=[A-Za-z0-9+/_-])")
NEXT_LINE = re.compile(r"""[\x20\t"']*(?:[\r\n]|\\[rn])(?:[\s"'>#*|]|\\[rn])*""")
LAST_LINE = re.compile(NEXT_LINE.pattern + r"""([A-Za-z0-9+/]{1,15}(?:=+(?![A-Za-z0-9+/_=-])|(?=(?:[\s"'>#*|]|\\[rn])+-----END)))""")
CONTEXT = re.compile(r"key|token|secret|passw|credential|auth|bearer|private|signature|cookie|session", re.IGNORECASE | re.ASCII)
SHORTEST, CONTEXT_CHARS, AROUND_CHARS, NOVELTY = 16, 40, 1000, 0.85

# Symbols of random keys, the smallest set first: hexadecimal, base32, one case with digits, base62 and base64.
ALPHABETS = (
    digits + "abcdef", digits + "ABCDEF", ascii_uppercase + "234567", digits + ascii_lowercase, digits + ascii_uppercase,
    digits + ascii_letters, digits + ascii_letters + "+/", digits + ascii_letters + "-_", digits + ascii_letters + "+/-_=",
)

# Words and identifiers that often stand beside keys without being secret.
IDENTIFIERS = (
    "access account address api application authorization base64 bearer bucket build cache certificate client "
    "cloud config connection content cookie credential database default description development document email "
    "encoding endpoint environment error example expires false file function group header host http https id "
    "identifier image import index input instance interface key language length link localhost message method "
    "module name null number object options output parameter password path permission port prefix private "
    "process production profile project property protocol provider public query reference region registry "
    "release request resource response result return schema secret security server service session signature "
    "source staging status storage string system table target template test timeout token true type update "
    "upload url user username value variable version www com org net 0123456789 abcdefghijklmnopqrstuvwxyz "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
).encode()


def _added_bytes(data: bytes, around: bytes) -> int:
    known = zstandard.ZstdCompressionDict(IDENTIFIERS + b" " + around, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    codec = zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)
    return len(codec.compress(data)) - len(codec.compress(b""))


@lru_cache(maxsize=4096)
def _random_bytes(alphabet: str, length: int) -> float:
    """Bytes that random strings of this alphabet and length add, on average."""
    draw = random.Random(length)
    return sum(_added_bytes("".join(draw.choices(alphabet, k=length)).encode(), b"") for _ in range(5)) / 5


def novelty(candidate: str, around: str) -> float:
    """Bytes that the candidate adds to what is known: near 0 for known strings, 1 for as many as a random string adds.

    The random string has the length of the candidate and the smallest usual
    alphabet that holds it, since long keys of few symbols pack well too.
    """
    used = set(candidate.rstrip("="))
    alphabet = next((a for a in ALPHABETS if used <= set(a)), ALPHABETS[-1])
    return _added_bytes(candidate.encode(), around.encode("utf-8", "replace")) / _random_bytes(alphabet, len(candidate))


def _around(text: str, start: int, end: int) -> str:
    """The text beside a string, with every copy of the string blanked, also one that reaches over the edge."""
    body, reach = text[start:end], AROUND_CHARS + end - start
    before, after = text[max(0, start - reach) : start], text[end : end + reach]
    blank = " " * len(body)
    return before.replace(body, blank)[-AROUND_CHARS:] + " " + after.replace(body, blank)[:AROUND_CHARS]


def _next_line(text: str, end: int, start: int) -> bool:
    """Whether only a line break, written or escaped, with quotes and indentation lies between two strings."""
    return 0 <= end <= start <= end + CONTEXT_CHARS and NEXT_LINE.fullmatch(text, end, start) is not None


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) in code points, ordered by start, then kind in the order of ``KINDS``.

    Known forms are leftmost matches, without overlap within a kind: assignments
    of six characters or more, access keys of twenty, hexadecimal runs of 24.
    ``novel`` strings mix letters and digits, follow a sensitive word within 40
    characters and compress to 85 % or more of what random ones need; such a span may lie
    in a known form, which it confirms. In ``name=value`` the name is context and
    the value is also measured by itself, from 16 characters on. Lines that follow
    each other share the context of the first, so a wrapped key is found to its
    end, with a short last line. All copies of the string are left out of the text it
    is compared with, so a secret that is repeated nearby is found each time.
    """
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    sensitive_end = -1
    for m in CANDIDATE.finditer(text):
        start, end = m.start(), m.end()
        if text[max(0, start - 1) : start + 1] in ("\\n", "\\r", "\\t"):
            start += 1
        name = NAME.match(text, start, end)
        value = name.end() if name else start
        before = CONTEXT.search(text, max(0, start - CONTEXT_CHARS), start) or _next_line(text, sensitive_end, start)
        named = CONTEXT.search(text, start, value)
        if not (before or named):
            continue
        sensitive_end = end
        for at in dict.fromkeys([value] * bool(named) + [start] * bool(before) + [value]):
            body = text[at:end]
            if len(body) < SHORTEST or not (re.search("[0-9]", body) and re.search("[A-Za-z]", body)):
                continue
            if novelty(body, _around(text, at, end)) >= NOVELTY:
                found.append((at, end, "novel"))
                if last := LAST_LINE.match(text, end):
                    found.append((*last.span(1), "novel"))
                break
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    for batch in batches:
        spans = [[{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(text.as_py() or "")] for text in batch.column("text")]
        names = [n for n in batch.schema.names if n != "secrets"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(spans, kind)], [*names, "secrets"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a column secrets: array of (start, end, kind); empty for a null or empty text."""
    plain = docs.drop("secrets")
    spans = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("kind", StringType())]))
    return plain.mapInArrow(_scan, StructType([*plain.schema.fields, StructField("secrets", spans)]))
