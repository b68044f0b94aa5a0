"""Personal data in texts: patterns propose spans, checks confirm them, and
words just before a span adjust its score.

Email addresses, IP addresses, card numbers and phone numbers are always
reported when their check passes.  Account numbers (IBAN, confirmed modulo 97)
and national id numbers are reported when pattern, check and nearby words
together reach ``LEAST_SCORE``.

The patterns start only where a longer run of their characters could start and
never step back, so a text's length costs linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.llm.columns import let, running_totals

LEAST_SCORE = 0.5
NEAR_CHARS = 40
NEAR_BONUS = 0.3


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, check, score and context words."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    near: str


def _ip_parts(x: Column) -> Column:
    small = lambda part: F.length(part).between(0, 3) & (F.concat(F.lit("0"), part).cast("int") <= 255)
    return F.forall(F.split(x, r"\."), lambda p: let(F.ltrim(p, F.lit("0")), lambda v: F.when(F.length(v) <= 3, small(v)).otherwise(False)))


def _card(x: Column) -> Column:
    return let(F.translate(x, " -", ""), lambda d: F.length(d).between(12, 19) & F.call_function("luhn_check", d))


def _phone(x: Column) -> Column:
    return F.length(F.translate(x, "+ ().-", "")).between(9, 15)


def _mod97(x: Column) -> Column:
    """An account number's check: first four characters last, letters as 10 to 35."""
    digit = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: (rest * F.when(c.between("0", "9"), 10).otherwise(100) + digit(c)) % 97
    plain = F.upper(F.translate(x, " ", ""))
    moved = let(plain, lambda p: F.concat(F.substr(p, F.lit(5)), F.left(p, F.lit(4))))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c))) == 1


# Characters of an account number, by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers in groups of four, as long as their country's are, so that a following word is no part of them."""
    groups = lambda n: rf"(?:\x20?[A-Z0-9]{{4}}){{{n // 4}}}" + (rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
    known = [rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}{groups(length - 4)}" for length, countries in IBAN_LENGTHS.items()]
    other = rf"(?!{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


LOCAL = "A-Za-z0-9._%+-"
BASE = (
    Kind("email", rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda x: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _ip_parts, 0.6, "ip|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card, 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone, 0.6, "phone|call|tel|mobile"),
)
MORE = (
    Kind("iban", _iban_pattern(), _mod97, 0.6, "iban|account|bank"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda x: F.lit(True), 0.3, "ssn|social|identity|passport"),
)


def words_before(pieces: Column) -> Column:
    """The ``NEAR_CHARS`` characters of wording before the end of each piece.

    Pieces without a letter, such as the commas of a list, are passed over, so
    that all items of a list have the words before it.
    """
    most = NEAR_CHARS // 2  # pieces of a letter and a space at least
    worded = lambda p: p.rlike(r"\p{L}")
    tails = F.transform(F.filter(pieces, worded), lambda p: F.right(p, F.lit(NEAR_CHARS)))
    last = lambda told, n: F.slice(told, F.greatest(n - most + 1, F.lit(1)), F.least(n, F.lit(most)))
    return let(tails, lambda told: F.transform(running_totals(F.transform(pieces, lambda p: worded(p).cast("int"))),
                                               lambda n: F.right(F.array_join(last(told, n), " "), F.lit(NEAR_CHARS))))


def kind_spans(text: Column, kind: Kind, rank: int) -> Column:
    """A kind's confirmed, leftmost non-overlapping matches in a text.

    Splitting at the pattern gives what lies between the matches, so positions
    are running lengths, in code points.
    """
    def placed(found: Column) -> Column:
        pieces = F.split(text, kind.pattern, -1)
        starts = lambda p: running_totals(F.transform(found, lambda m, i: F.length(F.get(p, i)) + F.when(i > 0, F.length(F.get(found, i - 1))).otherwise(0)))
        score = lambda before: F.lit(kind.score) + F.when(F.lower(before).rlike(rf"\b(?:{kind.near})"), NEAR_BONUS).otherwise(0.0)
        return let(pieces, lambda p: let(starts(p), lambda at: let(words_before(p), lambda before: F.transform(found, lambda m, i: F.struct(
            F.get(at, i).alias("start"), F.lit(rank).alias("rank"), (F.get(at, i) + F.length(m)).alias("end"),
            F.lit(kind.name).alias("kind"), m.alias("value"), score(F.get(before, i)).alias("score"))))))

    empty = F.expr("cast(array() as array<struct<start:int,rank:int,end:int,kind:string,value:string,score:double>>)")
    spans = let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(empty))
    return F.filter(spans, lambda s: kind.confirm(s["value"]))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``found``: an array of spans (``start``, ``end``, ``kind``, ``value``,
    ``score``, and ``rank``, the kind's place), ordered by start and kind.

    Positions count code points, ends are exclusive.  A null or empty text has
    no spans; an existing ``found`` column is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    parts = [kind_spans(body, kind, i) for i, kind in enumerate(BASE)]
    parts += [F.filter(kind_spans(body, kind, i), lambda s: s["score"] >= LEAST_SCORE) for i, kind in enumerate(MORE, len(BASE))]
    return docs.withColumn("found", F.sort_array(F.concat(*parts)))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind, all spans, and a digest of the four always-reported kinds."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda name: F.size(F.filter("found", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    base = listed(F.filter("found", lambda s: s["rank"] < len(BASE)))
    return found.select("doc_id", "found").select("doc_id", *[count(k.name) for k in BASE], F.sha2(base.cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
