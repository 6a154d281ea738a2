"""Finding personal data and credentials, with built-in expressions only.

Four formats count wherever they stand: e-mail addresses, IPv4 addresses,
card numbers and international phone numbers. For everything less formal,
generators with high recall propose candidates (key-like tokens, groups of
digits, account and social security numbers, colon groups, spelled-out
addresses), which may overlap each other and most of which are harmless.
Gradient-boosted trees judge each candidate by its format and the words before
it, and a threshold for each kind, calibrated on held-out candidates, decides
which ones join the findings. Of overlapping candidates the likeliest stays;
none may overlap one of the four formats.

The trees are fitted once per session on a bounded set of labelled examples
(``TRAINING_ROWS``), built by rule with values drawn from hashes, and turned
into plain conditions. Texts are read once and nothing is shuffled. Long lists
of matches are worked through in blocks, so that a text with very many of them
takes little more time for each.

Defined cases: a missing or empty text has no findings; repeated rows are
searched each; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache, reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "account", "identity", "secret"]
BASE_KINDS = KINDS[:4]

# The formats, written so that no start is tried twice within a run.
LOCAL = "[A-Za-z0-9._%+-]"
FORMATS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$"

# Generators: kind and pattern of what they propose.
TOKEN = "[A-Za-z0-9+/_-]"
SOCIAL = "[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
AT = r"(?: at | ?[\[(] ?at ?[\])] ?)"
DOT = r"(?:\.| dot | ?[\[(] ?dot ?[\])] ?)"
GENERATORS = {
    "key": ("secret", rf"(?<!{TOKEN})(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z]){TOKEN}{{12,}}+"),
    "digits": ("phone", rf"(?<![0-9A-Za-z+.,:/-])(?!{SOCIAL})\(?[0-9]++(?:[ ./()-]{{1,3}}+[0-9]++)*+(?![A-Za-z:])"),
    "spelled": ("email", rf"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{{2,64}}+{AT}[A-Za-z0-9-]{{2,}}+(?:{DOT}[A-Za-z]{{2,}}+){{1,3}}+"),
    "account": (
        "account",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4})(?: ?(?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}+"
        r"(?: ?(?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
    ),
    "colons": ("ip", r"(?<![0-9A-Za-z:.])(?:[0-9A-Fa-f]{0,4}:){2,7}+[0-9A-Fa-f]{1,4}+(?![0-9A-Za-z:])"),
    "social": ("identity", rf"(?<![0-9A-Za-z-]){SOCIAL}"),
}
PHONE_DIGITS = (9, 11)
CONTEXT_CHARACTERS = 24
CREDENTIAL_WORDS = r"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|api[ _-]?key|access[ _-]?key|auth)"
CALL_WORDS = r"(?i)(?:phone|tel|mobile|cell|call|fax|whatsapp|reach|text me)"
NUMBER_WORDS = r"(?i)\b(?:order|part|isbn|item|invoice|serial|ref|case|no|id|total|version)\b"


def _count(value: Column, others: str) -> Column:
    return F.length(F.regexp_replace(value, others, ""))


def _remainder(value: Column) -> Column:
    """An account number's remainder by 97, its first four characters read last and letters as 10 to 35."""
    turned = F.concat(F.substr(value, F.lit(5)), F.substr(value, F.lit(1), F.lit(4)))

    def add(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.regexp_extract_all(turned, F.lit("."), F.lit(0)), F.lit(0), add)


FEATURES: dict[str, Callable[[Column, Column], Column]] = {
    "length": lambda value, before: F.length(value),
    "digits": lambda value, before: _count(value, "[^0-9]"),
    "digit_share": lambda value, before: _count(value, "[^0-9]") / F.length(value),
    "upper_share": lambda value, before: _count(value, "[^A-Z]") / F.length(value),
    "punctuation": lambda value, before: _count(value, "[A-Za-z0-9]"),
    "hexadecimal": lambda value, before: value.rlike("^[0-9a-f]+$"),
    "cloud_key": lambda value, before: value.rlike("^(?:AKIA|ASIA|ghp_|sk_live_|xox[bp]-)"),
    "assigned": lambda value, before: before.rlike("[=:] ?[\"']?$"),
    "credential": lambda value, before: before.rlike(CREDENTIAL_WORDS),
    "call": lambda value, before: before.rlike(CALL_WORDS),
    "number": lambda value, before: before.rlike(NUMBER_WORDS),
    "spelled_at": lambda value, before: value.rlike(r"[\[(] ?at ?[\])]"),
    "spelled_dot": lambda value, before: value.rlike(r"[ \[(]dot[ \])]"),
    "usual_groups": lambda value, before: value.rlike(
        r"^(?:\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}|0[0-9](?:[ .-][0-9]{2}){4}|\(?0[0-9]{2,4}\)?[ /-]{1,2}[0-9 ]{5,9})$"
    ),
    "date": lambda value, before: value.rlike(r"^(?:(?:19|20)[0-9]{2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-])"),
    "account": lambda value, before: F.when(
        value.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9 ]+$"), _remainder(F.replace(value, F.lit(" "), F.lit(""))) == 1
    ).otherwise(False),
    "pairs": lambda value, before: value.rlike("^(?:[0-9A-Fa-f]{1,2}:)+[0-9A-Fa-f]{1,2}$"),
}

TRAINING_ROWS = 12000
PRECISION = 0.98
# Values in the examples: a form is a pattern over 16 hash digits and what it becomes.
FORMS = {
    "national": [
        ("^(...)(...)(....).*", "($1) $2-$3"),
        ("^(...)(...)(....).*", "$1-$2-$3"),
        ("^(...)(...)(....).*", "$1.$2.$3"),
        ("^(.)(..)(..)(..)(..).*", "0$1 $2 $3 $4 $5"),
        ("^(...)(.......).*", "0$1 $2"),
        ("^(..)(...)(....).*", "0$1/$2 $3"),
    ],
    "run": [("^(.{10}).*", "$1"), ("^(...)(...)(...).*", "$1 $2 $3"), ("^(.)(..)(......)(.).*", "$1-$2-$3-$4")],
    "day": [("^(.)(.)(.).*", "2019-0$1-1$2 1$3"), ("^(.)(.)(..).*", "1$1.0$2.2021 $3"), ("^(.)(.)(.).*", "201$1/0$2/1$3 10")],
    "social": [("^(...)(..)(....).*", "$1-$2-$3")],
    "network": [
        ("^(....)(....)(..)(.).*", "2001:db8:$1:$2::$3:$4"),
        ("^(...)(...)(...)(...).*", "fe80::$1a:b$2:$3c:$4"),
        ("^(...)(...)(...)(..)(..).*", "2a02:$1e:$2:$3:f$4:$5:1:2"),
    ],
    "clock": [("^(.)(.)(.).*", "1$1:3$2:5$3"), ("^(..)(..)(.)(.).*", "$1:$2:a$3:$4e:00:1b"), ("^(.)(.).*", "$1:$2:3")],
}
# Example texts: a label, and texts whose {names} are filled in.
EXAMPLES = {
    1: [
        "password={hex}",
        'token = "{long}"',
        "api_key: {long}",
        "and {cloud} for",
        "secret={upper}",
        "phone {national}",
        "my phone is {national}",
        "call me at {national}",
        "mobile: {national}",
        "{national}",
        "thanks, {national} as ever",
        "tel. {run}",
        "call {run}",
        "write to {name} [at] mail [dot] com",
        "write to {name}(at)mail.com",
        "{name} at mail dot com",
        "ask {name} at shop dot example dot org",
        "account {account}",
        "pay to {account} soon",
        "{spaced}",
        "transfer to {spaced}",
        "my number is {social}",
        "{social}",
        "from {network} came",
        "{network}",
    ],
    0: [
        "commit {long}",
        "see the file {hex}",
        "in section {upper} of",
        "order {national}",
        "part no {national}",
        "invoice {national}",
        "serial {upper}",
        "id={hex}",
        "build-{upper}",
        "with {word} only",
        "{word}",
        "checksum: {long}",
        "order {run}",
        "a sum of {run} in",
        "isbn {run}",
        "on {day}",
        "{day}",
        "look at {name}.com",
        "we met at {name}.then",
        "part {wrong}",
        "{wrong}",
        "part no {social}",
        "order {social}",
        "at {clock}",
        "{clock}",
    ],
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _sweep(items: Column, carry: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """What ``step`` gives out for each item in turn, an array of SQL type ``kind``.

    ``step(carry, item)`` returns a struct of what it carries on to the next
    item and of ``out``. Adding to an array copies it, so results are gathered
    in blocks of about the root of their number.
    """

    def swept(items: Column) -> Column:
        block = F.greatest(F.ceil(F.sqrt(F.size(items))).cast("int"), F.lit(1))

        def add(done: Column, item: Column) -> Column:
            return _let(
                step(done["carry"], item),
                lambda r: F.struct(r["carry"].alias("carry"), F.concat(done["out"], F.array(r["out"])).alias("out")),
            )

        def add_block(done: Column, at: Column) -> Column:
            start = F.struct(done["carry"].alias("carry"), F.array().cast(f"array<{kind}>").alias("out"))
            return _let(
                F.aggregate(F.slice(items, at + 1, block), start, add),
                lambda r: F.struct(r["carry"].alias("carry"), F.concat(done["out"], F.array(r["out"])).alias("out")),
            )

        start = F.struct(carry.alias("carry"), F.array().cast(f"array<array<{kind}>>").alias("out"))
        blocks = F.sequence(F.lit(0), F.size(items), block)
        return F.aggregate(blocks, start, add_block, lambda done: F.flatten(done["out"]))

    return _let(items, swept)


def _spans(text: Column, pattern: str) -> tuple[Column, Column]:
    """All matches, and the texts around them; missing where there is no match."""
    found = text.rlike(pattern)
    return (
        F.when(found, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))),
        F.when(found, F.split(text, pattern, -1)),
    )


def _starts(matches: Column, gaps: Column) -> Column:
    """Where each match starts: the lengths of all that stands before it."""
    steps = F.zip_with(matches, gaps, lambda match, gap: F.struct(F.length(match).alias("m"), F.length(gap).alias("g")))

    def step(at: Column, s: Column) -> Column:
        return F.struct((at + s["g"] + s["m"]).alias("carry"), (at + s["g"]).alias("out"))

    return _sweep(F.filter(steps, lambda s: s["m"].isNotNull()), F.lit(0), step, "int")


def _contexts(matches: Column, gaps: Column) -> Column:
    """The characters before each match, as far back as the match before it."""
    earlier = F.concat(F.array(F.lit("")), matches)
    return F.zip_with(earlier, gaps, lambda match, gap: F.right(F.concat(match, gap), F.lit(CONTEXT_CHARACTERS)))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(OCTETS)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "card":
        return F.length(digits).between(14, 19) & (_luhn(digits) % 10 == 0)
    return F.lit(True)


def _check(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["value"])


def _luhn(digits: Column) -> Column:
    """Digits summed from the right, every second one doubled and its digits added."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when((F.length(digits) - i) % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _located(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Add ``<name>_at``, ``<name>_is`` and ``<name>_gaps``: starts and values of all matches, and the texts around them."""
    for name, pattern in patterns.items():
        matches, gaps = _spans(F.col("_text"), pattern)
        docs = docs.withColumns({f"{name}_is": matches, f"{name}_gaps": gaps})
    return docs.withColumns({f"{name}_at": _starts(F.col(f"{name}_is"), F.col(f"{name}_gaps")) for name in patterns})


def _items(name: str, kind: str) -> Column:
    """Matches as (start, rank of the kind, end, kind, value)."""
    items = F.zip_with(
        f"{name}_at",
        f"{name}_is",
        lambda at, value: F.struct(
            at.alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            (at + F.length(value)).alias("end"),
            F.lit(kind).alias("kind"),
            value.alias("value"),
        ),
    )
    return F.coalesce(items, F.array().cast(f"array<{SPAN}>"))


SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def candidates(docs: DataFrame) -> DataFrame:
    """Add ``_candidates``: what the generators propose in ``_text``, with features."""
    docs = _located(docs, {name: pattern for name, (_, pattern) in GENERATORS.items()})

    def proposed(name: str, kind: str) -> Column:
        contexts = _contexts(F.col(f"{name}_is"), F.col(f"{name}_gaps"))
        pairs = F.zip_with(_items(name, kind), contexts, lambda i, b: F.struct(i.alias("item"), b.alias("before")))
        likely = F.filter(pairs, lambda c: c["item"].isNotNull() & _possible(name, c["item"]["value"]))
        return F.coalesce(likely, F.array().cast(f"array<struct<item:{SPAN},before:string>>"))

    def described(c: Column) -> Column:
        features = (f(c["item"]["value"], c["before"]).cast("double").alias(n) for n, f in FEATURES.items())
        return F.struct(c["item"].alias("item"), *features)

    docs = docs.withColumn("_proposed", F.concat(*(proposed(name, kind) for name, (kind, _) in GENERATORS.items())))
    names = [f"{name}_{part}" for name in GENERATORS for part in ("at", "is", "gaps")]
    return docs.withColumn("_candidates", F.transform("_proposed", described)).drop("_proposed", *names)


def _possible(name: str, value: Column) -> Column:
    return _count(value, "[^0-9]").between(*PHONE_DIGITS) if name == "digits" else F.lit(True)


def labelled_examples(spark: SparkSession, rows: int = TRAINING_ROWS) -> DataFrame:
    """Candidates found in example texts, with their features and ``label``."""
    templates = [(label, text) for label, texts in EXAMPLES.items() for text in texts]
    seeds = spark.range(rows).withColumn("seed", F.sha2(F.col("id").cast("string"), 256))
    seeds = seeds.withColumn("digits", F.rpad(F.regexp_replace("seed", "[^0-9]", ""), 16, "7"))
    seed, digits = F.col("seed"), F.col("digits")
    body = F.concat(F.lit("BANK"), F.substring(digits, 1, 14))
    check = F.lpad((98 - _remainder(F.concat(F.lit("GB00"), body))).cast("string"), 2, "0")
    wrong = F.lpad(F.pmod(check.cast("int") + 7, F.lit(97)).cast("string"), 2, "0")
    groups = F.concat(F.lit("GB"), check, F.regexp_replace(body, "(.{1,4})", " $1"))
    values = {
        "{hex}": F.substring(seed, 1, 18),
        "{long}": F.substring(seed, 3, 40),
        "{upper}": F.upper(F.substring(F.regexp_replace(F.base64(F.unhex(seed)), "[^A-Za-z0-9]", "0"), 1, 16)),
        "{cloud}": F.concat(F.lit("AKIA"), F.upper(F.substring(seed, 9, 16))),
        "{name}": F.concat(F.lit("n"), F.substring(seed, 1, 6)),
        "{word}": F.concat(F.translate(F.substring(seed, 1, 18), "0123456789abcdef", "etaoinshrdlu-mfw"), F.substring(digits, 1, 1)),
        "{account}": F.concat(F.lit("GB"), check, body),
        "{spaced}": groups,
        "{wrong}": F.concat(F.lit("GB"), wrong, F.substr(groups, F.lit(5))),
    }
    for name, forms in FORMS.items():
        made = F.array(*(F.regexp_replace(digits, pattern, form) for pattern, form in forms))
        values[f"{{{name}}}"] = made[F.pmod(F.xxhash64("id"), F.lit(len(forms))).cast("int")]
    kinds = F.array(*(F.struct(F.lit(label).alias("label"), F.lit(text).alias("text")) for label, text in templates))
    chosen = seeds.withColumn("example", kinds[(F.col("id") % len(templates)).cast("int")])
    text = reduce(lambda t, item: F.replace(t, F.lit(item[0]), item[1]), values.items(), F.col("example.text"))
    texts = chosen.select("id", F.col("example.label").cast("double").alias("label"), text.alias("_text"))
    # Without this exchange the optimizer would make each text again for every pattern.
    return candidates(texts.repartition(4)).select("id", "label", F.inline("_candidates"))


@lru_cache(maxsize=4)
def fitted(spark: SparkSession) -> tuple[tuple[tuple[float, str], ...], dict[str, float]]:
    """Weighted trees and, for each kind, the least probability whose held-out precision is high enough."""
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(labelled_examples(spark))
    rows = rows.select("id", "label", "features", "item.kind").cache()
    held_out = F.pmod(F.xxhash64("id", F.lit("held out")), F.lit(4)) == 0
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=7).fit(rows.where(~held_out))
    judged = model.transform(rows.where(held_out)).select(
        "kind", F.round(vector_to_array("probability")[1], 3).alias("p"), "label"
    )
    levels = judged.groupBy("kind", "p").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("good"))
    thresholds, seen = dict.fromkeys(KINDS, 1.0), dict.fromkeys(KINDS, (0, 0.0))
    for level in levels.orderBy(F.desc("p")).collect():  # at most TRAINING_ROWS / 4 levels
        n, good = seen[level["kind"]]
        n, good = seen[level["kind"]] = n + level["n"], good + level["good"]
        if good >= PRECISION * n:
            thresholds[level["kind"]] = level["p"]
    rows.unpersist()
    trees = zip(model.treeWeights, (tree.toDebugString for tree in model.trees))
    return tuple(trees), {kind: max(p - 0.0005, 0.5) for kind, p in thresholds.items()}


def probability(trees: tuple[tuple[float, str], ...], features: Column) -> Column:
    """The boosted trees as conditions on the features of a candidate."""
    names = list(FEATURES)

    def node(lines: list[str]) -> Column:
        line = lines.pop(0)
        if leaf := re.match(r"Predict: (\S+)", line):
            return F.lit(float(leaf[1]))
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node(lines)
        lines.pop(0)  # the matching "Else"
        return F.when(features[names[int(feature)]] <= float(limit), low).otherwise(node(lines))

    total = F.lit(0.0)
    for weight, text in trees:
        total += F.lit(weight) * node([line.strip() for line in text.splitlines()[1:] if line.strip()])
    return 1 / (1 + F.exp(-2 * total))


def likely(thresholds: dict[str, float], kind: Column, p: Column) -> Column:
    """Whether a candidate of ``kind`` with probability ``p`` is a finding."""
    return reduce(lambda rest, item: F.when(kind == item[0], p >= item[1]).otherwise(rest), thresholds.items(), F.lit(False))


def _settled(spans: Column) -> Column:
    """The items of ``spans`` (item, p) without those that overlap a likelier one, in order.

    Sorted by start, spans fall into clusters that do not touch each other, and
    each cluster is settled by itself. ``p`` is the negative probability, or -2
    for one of the four formats, which always stay.
    """
    judged = f"struct<item:{SPAN},p:double>"
    last = F.lit(2**31 - 1)
    end = F.struct(last.alias("start"), F.lit(0).alias("rank"), last.alias("end"), F.lit("").alias("kind"), F.lit("").alias("value"))
    items = F.concat(F.array_sort(spans), F.array(F.struct(end.alias("item"), F.lit(0.0).alias("p"))))
    none = F.array().cast(f"array<{judged}>")

    def step(carry: Column, s: Column) -> Column:
        meets = s["item"]["start"] < carry["end"]
        return F.struct(
            F.struct(
                F.when(meets, F.greatest(carry["end"], s["item"]["end"])).otherwise(s["item"]["end"]).alias("end"),
                F.when(meets, F.concat(carry["open"], F.array(s))).otherwise(F.array(s)).alias("open"),
            ).alias("carry"),
            F.when(~meets, carry["open"]).otherwise(none).alias("out"),
        )

    def settle(cluster: Column) -> Column:
        def add(done: Column, s: Column) -> Column:
            item = s["item"]
            apart = ~F.exists(done, lambda d: (d["start"] < item["end"]) & (item["start"] < d["end"]))
            return F.when((s["p"] == -2) | apart, F.concat(done, F.array(item))).otherwise(done)

        by_rank = F.array_sort(F.transform(cluster, lambda s: F.struct(s["p"].alias("p"), s["item"].alias("item"))))
        several = F.aggregate(by_rank, F.array().cast(f"array<{SPAN}>"), add)
        return F.when(F.size(cluster) > 1, several).otherwise(F.transform(cluster, lambda s: s["item"]))

    clusters = _sweep(items, F.struct(F.lit(0).alias("end"), none.alias("open")), step, f"array<{judged}>")
    return F.array_sort(F.flatten(F.transform(clusters, settle)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``base_spans`` and ``spans`` to ``docs``, replacing columns of these names.

    Spans are (start, rank, end, kind, value) in code points, end exclusive,
    sorted by start and then kind in the order of KINDS.
    """
    trees, thresholds = fitted(docs.sparkSession)
    inner = docs.select(F.struct("*").alias("_row"), F.coalesce("text", F.lit("")).alias("_text"))
    found = _located(inner, FORMATS)
    base = F.concat(*(F.filter(_items(kind, kind), _check(kind)) for kind in BASE_KINDS))
    found = candidates(found.select("_row", "_text", F.array_sort(base).alias("base_spans")))
    scored = F.transform(
        "_candidates", lambda c: F.struct(c["item"].alias("item"), (-probability(trees, c)).alias("p"))
    )
    found = found.select("_row", "base_spans", scored.alias("_scored")).withColumn(
        "_added", F.filter("_scored", lambda c: likely(thresholds, c["item"]["kind"], -c["p"]))
    )
    formats = F.transform("base_spans", lambda s: F.struct(s.alias("item"), F.lit(-2.0).alias("p")))
    spans = F.when(F.size("_added") == 0, F.col("base_spans")).otherwise(_settled(F.concat(formats, F.col("_added"))))
    kept = [c for c in docs.columns if c not in ("base_spans", "spans")]
    return found.select(*(F.col("_row").getField(c).alias(c) for c in kept), "base_spans", spans.alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by its kind, as in ``<email>``.

    Findings that overlap are replaced together, by the kind of the first.
    """
    found = find_personal_data(docs.select(F.struct("*").alias("row"), "text"))

    def step(done: Column, span: Column) -> Column:
        """The text since the last finding, and the finding's tag unless it overlaps that one."""
        tag = F.when(span["start"] >= done, F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        cut = F.struct(done.alias("from"), F.greatest(span["start"], done).alias("to"), tag.alias("tag"))
        return F.struct(F.greatest(done, span["end"]).alias("carry"), cut.alias("out"))

    cuts = _sweep(F.col("spans"), F.lit(0), step, "struct<from:int,to:int,tag:string>")
    block = F.ceil(F.sqrt(F.size("cuts"))).cast("int")

    def pieces(at: Column) -> Column:
        """The new text of a block of cuts, taken from the part of the text that they span."""

        def joined(part: Column) -> Column:
            first = part[0]["from"]
            region = F.substr(F.col("text"), first + 1, F.element_at(part, -1)["to"] - first)
            return _let(
                region,
                lambda r: F.array_join(
                    F.transform(
                        part, lambda c: F.concat(F.substr(r, c["from"] - first + 1, c["to"] - c["from"]), c["tag"])
                    ),
                    "",
                ),
            )

        return _let(F.slice("cuts", at + 1, block), joined)

    cut = found.select("row", "text", F.array_max(F.transform("spans", lambda s: s["end"])).alias("end"), cuts.alias("cuts"))
    starts = F.sequence(F.lit(0), F.size("cuts") - 1, block)
    text = F.when(F.size("cuts") == 0, F.col("text")).otherwise(
        F.concat(F.array_join(F.transform(starts, pieces), ""), F.substr(F.col("text"), F.col("end") + 1))
    )
    return cut.select(*(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))
