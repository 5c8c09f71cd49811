"""Personal data in texts, found by labelers that vote.

Spans with a strict form (e-mail, IP address, payment card, international phone
number) always count. Looser candidates, such as a phone number without country
code, are judged by three labelers: their form, known values, and the words
before them. No labeler is trusted beforehand. Expectation-maximisation over the
counts of all vote combinations estimates how reliable each one is, and a small
logistic model trained on its verdicts decides each span. All work on texts
and spans is done by SQL functions.
"""

from __future__ import annotations

from itertools import product
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import let, running
from riskloom.llm.common import stored, whole_text

KINDS = ("email", "ip", "card", "phone")
# Possessive parts keep the time linear; they match what greedy ones would.
_LOCAL = "[A-Za-z0-9._%+-]"
STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "phone": "+"}

# Loose candidates: national phone numbers, social security numbers, IBANs, spelled-out e-mail addresses.
LOOSE_KINDS = ("phone", "ssn", "iban", "email")
LOOSE = (r"(?<![0-9A-Za-z+(.-])(?:(?:\([2-9][0-9]{2}\)\x20?|[2-9][0-9]{2}[.\x20-])[0-9]{3}[.\x20-][0-9]{4}"
         r"|[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?"
         r"|[A-Za-z0-9._-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:[\[(]dot[\])]|\.)\x20?[A-Za-z0-9-]{1,63}){1,4})"
         r"(?![0-9A-Za-z-])")
BEFORE = 32  # characters before a span that the context labeler reads
FOR_IT = r"(?i)\b(?:phone|tel|telephone|mobile|cell|call|fax|mail|e-mail|contact|write|ssn|social security|iban|account|bank)\b"
AGAINST_IT = r"(?i)\b(?:order|invoice|part|serial|version|build|item|ticket|page|isbn|ref|reference|model|no)\b"
# Known values. Country domains have two letters; these are the common general ones.
TOP_DOMAINS = ("app", "biz", "cloud", "com", "coop", "dev", "edu", "gov", "info", "int", "mil", "mobi", "museum", "name", "net",
               "online", "org", "pro", "shop", "site", "store", "tech", "xyz")
# Length of an IBAN by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AT": 20, "BE": 16, "BG": 22, "BR": 29, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20,
    "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26, "IT": 27, "LI": 21,
    "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SA": 24, "SE": 24,
    "SI": 19, "SK": 24, "SM": 27, "TR": 26, "UA": 29,
}
# North American area codes that are never given out, and numbers kept for fiction (555-01xx).
NO_AREA = "^(?:.11|.9|37|96)|^...55501"
# Social security area numbers that were never given out, and two numbers printed on sample cards.
NO_SSN_AREA = "^(?:000|666|73[4-9]|74|77[3-9]|7[89]|8|9)|^(?:078051120|219099999)$"


SPAN = "struct<start: int, end: int, value: string, before: string>"


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def spans(text: Column, pattern: str) -> Column:
    """Start, end (exclusive), value and the text before each leftmost match, counted in characters.

    The pieces between the matches give the distances. ``before`` holds up to
    ``BEFORE`` characters, no more than since the match before the last.
    """
    def placed(values: Column) -> Column:
        pieces = F.zip_with(values, F.slice(F.split(text, pattern, -1), 1, F.size(values)),
                            lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
        return let(pieces, lambda p: F.zip_with(F.transform(p, lambda piece, i: F.struct(
            piece["value"].alias("value"), F.right(F.concat(F.coalesce(F.get(p, i - 1)["value"], F.lit("")), piece["gap"]), F.lit(BEFORE)).alias("before"))),
            running(F.transform(p, lambda piece: (F.char_length(piece["value"]) + F.char_length(piece["gap"])).cast("long")), lambda a, b: a + b),
            lambda piece, end: F.struct((end - F.char_length(piece["value"])).cast("int").alias("start"), end.cast("int").alias("end"),
                                        piece["value"].alias("value"), piece["before"].alias("before"))))

    return F.when(text.rlike(pattern), let(F.regexp_extract_all(text, F.lit(pattern), 0), placed)).otherwise(no_spans())


def apart_from(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``.

    In order of their starts, a span is free if all others before it have ended and the next one starts after it.
    """
    def free(ordered: Column) -> Column:
        ended = running(F.transform(ordered, lambda s: F.when(s["other"], s["end"]).otherwise(0).cast("long")), F.greatest)
        starts = F.transform(F.reverse(ordered), lambda s: F.when(s["other"], s["start"]).otherwise(2**31 - 1).cast("long"))
        sides = F.arrays_zip(ordered.alias("s"), ended.alias("ended"), F.reverse(running(starts, F.least)).alias("next"))
        kept = F.filter(sides, lambda x: ~x["s"]["other"] & (x["ended"] <= x["s"]["start"]) & (x["next"] >= x["s"]["end"]))
        return F.transform(kept, lambda x: x["s"]["span"])

    marked = F.concat(
        F.transform(others, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.lit(True).alias("other"), F.lit(None).cast(SPAN).alias("span"))),
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(False).alias("other"), s.alias("span"))))
    return let(F.sort_array(marked), free)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes(kind: str, value: Column) -> Column:
    """The checks beyond the pattern."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})$"))
    if kind == "card":
        return F.char_length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.char_length(_digits(value)).between(9, 15)
    return F.lit(True)


def _accepted(kind: str, nth: int) -> Column:
    """The strict spans of one kind that pass its checks."""
    valid = F.filter(f"_{kind}", lambda s: _passes(kind, s["value"]))
    return F.transform(valid, lambda s: _span(s["start"], F.lit(nth), s["end"], F.lit(kind)))


def _span(start: Column, nth: Column, end: Column, kind: Column) -> Column:
    return F.struct(start.alias("start"), nth.alias("nth"), end.alias("end"), kind.alias("kind"))


def _count(kind: str) -> Column:
    return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _votes(kind: Column, value: Column, before: Column) -> Column:
    """Each labeler's vote: 1 for, -1 against, 0 for no opinion."""
    digits = _digits(value)
    form = F.when(kind == "ssn", F.when(digits.rlike("^(?:000|666|9)|^...00|0000$"), -1).otherwise(1)).when(
        kind == "phone", F.when(digits.rlike("^...[2-9]"), 1).otherwise(-1)).when(
        kind == "iban", F.when(F.char_length(F.replace(value, F.lit(" "))).between(15, 34), 1).otherwise(-1)).otherwise(0)
    domain = F.lower(F.regexp_extract(value, "([A-Za-z]+)$", 1))
    ibans = F.concat_ws("|", *[F.lit(f"{country}.{{{length - 2}}}") for country, length in IBAN_LENGTHS.items()])
    known = F.when(kind == "email", domain.isin(*TOP_DOMAINS) | (F.char_length(domain) == 2)).when(
        kind == "iban", F.regexp_like(F.replace(value, F.lit(" ")), F.concat(F.lit("^(?:"), ibans, F.lit(")$")))).when(
        kind == "phone", ~digits.rlike(NO_AREA)).otherwise(~digits.rlike(NO_SSN_AREA))
    known = F.when(known, 1).otherwise(-1)
    context = F.when(before.rlike(FOR_IT), 1).when(before.rlike(AGAINST_IT), -1).otherwise(0)
    return F.struct(form.alias("form"), known.alias("known"), context.alias("context"))


def labeler_posteriors(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """How likely each vote combination marks personal data, from counts alone.

    Expectation-maximisation: verdicts weigh votes by reliability, and
    reliabilities follow from the verdicts. It starts from the share of votes in favour.
    """
    belief = {v: (1 + sum(x > 0 for x in v)) / (2 + sum(x != 0 for x in v)) for v in counts}
    for _ in range(rounds):
        yes = 1 + sum(n * belief[v] for v, n in counts.items())
        no = 1 + sum(n * (1 - belief[v]) for v, n in counts.items())
        rate = {}
        for i, vote in product(range(len(next(iter(counts), ()))), (-1, 0, 1)):
            # One imagined vote in line with the truth for each labeler keeps its meaning.
            rate[i, vote] = (
                (0.5 + (vote > 0) + sum(n * belief[v] for v, n in counts.items() if v[i] == vote)) / (yes + 1.5),
                (0.5 + (vote < 0) + sum(n * (1 - belief[v]) for v, n in counts.items() if v[i] == vote)) / (no + 1.5))
        for v in belief:
            odds = log(yes / no) + sum(log(rate[i, x][0] / rate[i, x][1]) for i, x in enumerate(v) if x)
            belief[v] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
    return belief


def span_classifier(counts: dict[tuple[int, ...], int], belief: dict[tuple[int, ...], float],
                    steps: int = 500, rate: float = 0.5) -> list[float]:
    """Bias and vote weights of a logistic model fitted to the posteriors of all combinations."""
    weights = [0.0] * (1 + len(next(iter(counts), (0, 0, 0))))
    total = sum(counts.values()) or 1
    for _ in range(steps):
        slope = [0.0] * len(weights)
        for votes, n in counts.items():
            inputs = (1, *votes)
            p = 1 / (1 + exp(-sum(w * x for w, x in zip(weights, inputs, strict=True))))
            for i, x in enumerate(inputs):
                slope[i] += n / total * (belief[votes] - p) * x
        weights = [w + rate * (s - 0.001 * w) for w, s in zip(weights, slope, strict=True)]
    return weights


def _listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind."""
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"], s["nth"], s["end"], s["kind"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts of strict spans, ``strict_spans`` and ``spans`` of every row.

    The lists look like ``email:10:31,phone:40:55``: character positions, the end
    exclusive, by start and kind. ``spans`` adds the loose candidates that the
    trained classifier accepts and that overlap no strict span. A NULL or empty
    text has none. Repeated rows stay; other columns are ignored.
    """
    text = F.col("text")
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    for kind in KINDS:
        matched = spans(text, STRICT[kind])
        if kind in NEEDS:
            matched = F.when(F.contains(text, F.lit(NEEDS[kind])), matched).otherwise(no_spans())
        found = found.withColumn(f"_{kind}", matched)
    found = found.withColumn("_loose", spans(text, LOOSE))
    found = found.withColumn("strict", F.concat(*[_accepted(kind, nth) for nth, kind in enumerate(KINDS)]))

    def judged(s: Column) -> Column:
        value = s["value"]
        kind = F.when(value.rlike(r"at[\])]"), "email").when(value.rlike("^[A-Z]"), "iban").when(
            value.rlike("^[0-9]{3}-[0-9]{2}-"), "ssn").otherwise("phone")
        nth = F.when(kind == "email", 0).when(kind == "phone", 3).when(kind == "ssn", 4).otherwise(5)
        return F.struct(_span(s["start"], nth, s["end"], kind).alias("span"), _votes(kind, value, s["before"]).alias("votes"))

    found = stored(found.select("doc_id", "strict", F.transform(apart_from(F.col("_loose"), F.col("strict")), judged).alias("loose")), "personal-data")
    rows = found.select(F.explode("loose.votes").alias("v")).groupBy("v.form", "v.known", "v.context").count().collect()
    counts = {(r["form"], r["known"], r["context"]): r["count"] for r in rows}  # 27 combinations at most
    bias, *weights = span_classifier(counts, labeler_posteriors(counts))

    def accepted(s: Column) -> Column:
        votes = s["votes"]
        return votes["form"] * weights[0] + votes["known"] * weights[1] + votes["context"] * weights[2] + bias > 0

    added = F.transform(F.filter("loose", accepted), lambda s: s["span"])
    return found.select("doc_id", *map(_count, KINDS), _listed(F.col("strict")).alias("strict_spans"),
                        _listed(F.concat("strict", added)).alias("spans"))
