"""Find credentials in texts, with a random forest that removes false positives.

A pattern lists candidates: long runs of key characters that hold a digit, with the word before them.  A forest
trained on labelled findings then tells credentials from digests, numbers and placeholders.  It looks at the
candidate's length, its changes between kinds of characters, how much of it dictionary words cover, whether it
is part of a path, and the neighbouring word.  The trained trees are written out as one SQL expression, so a
scan is a single pass over the texts without a shuffle.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import free_name, read_table

# An optional word with an assignment sign, quote or space after it, and a run of key characters with a digit.
# Possessive quantifiers and the check at the start keep the search linear in the text.
CANDIDATE = (r"""(?<![A-Za-z0-9+/_.-])(?:[A-Za-z_-]{2,24}+[ =:"']{1,4}+)?"""
             r"""(?=[A-Za-z+/_.-]*+[0-9])[A-Za-z0-9+/_.-]{11,}[A-Za-z0-9+/=_-]""")
VALUE = r"[A-Za-z0-9+/_.-]+={0,2}$"
SECRET_WORDS = "password|passwd|pwd|secret|token|api_key|apikey|access_key|private_key|auth|bearer|credential"
HARMLESS_WORDS = "commit|sha|md5|digest|checksum|uuid|id|version|isbn|phone|tel|card|ref|order|invoice|file|path|revision"
DICTIONARY = "example|sample|test|dummy|change|me|your|here|key|password|secret|token|value|placeholder|default|admin|user|xxx+|abc|123456?|000+|the|and|with|from|name|file|home|lib|image|page|index|data"

FEATURES = {
    "width": "length(value)",
    "digits": "regexp_count(value, '[0-9]') / length(value)",
    "capitals": "regexp_count(value, '[A-Z]') / length(value)",
    "small_letters": "regexp_count(value, '[a-z]') / length(value)",
    "changes": "regexp_count(value, '(?<=[A-Za-z])[0-9]|(?<=[0-9a-z])[A-Z]|(?<=[0-9])[a-z]') / length(value)",
    "syllables": "regexp_count(lower(value), '[aeiou][b-df-hj-np-tv-z]') / length(value)",
    "beyond_hex": "regexp_count(value, '[g-zG-Z]') / length(value)",
    "variety": "size(array_distinct(split(value, ''))) / length(value)",
    "dictionary": f"1 - length(regexp_replace(lower(value), '{DICTIONARY}', '')) / length(value)",
    "path": "regexp_count(value, '[/.]')",
    "assigned": "cast(found rlike '[=:]' as int)",
    "secret_word": f"cast(lower(word) rlike '{SECRET_WORDS}' as int)",
    "harmless_word": f"cast(lower(word) rlike '^({HARMLESS_WORDS})$' as int)",
    "provider_key": "cast(value rlike '^(AKIA|ASIA|AIza|ghp_|gho_|xox[abp]-|sk_live_|glpat-)' as int)",
}


def starter_findings(spark: SparkSession, size: int = 6000) -> DataFrame:
    """Labelled findings to start with: ``found`` (a word and a value) and ``label`` (1: a credential).

    They are generated by rule, from fixed seeds, and hold no real credential.  Teams with reviewed findings of
    their own pass those to ``fit_forest`` instead, or both together.
    """
    def characters(alphabet: str, least: int, most: int, salt: int) -> str:
        # Digests of the row number give the letters, so the rows never change between runs.
        pick = f"substr('{alphabet}', cast(pmod(xxhash64(id, {salt}, i), {len(alphabet)}) + 1 as int), 1)"
        return f"array_join(transform(sequence(1, {least} + cast(pmod(xxhash64(id, {salt}), {most - least + 1}) as int)), i -> {pick}), '')"

    def one_of(words: str, salt: int) -> str:
        options = ", ".join(f"'{w}'" for w in words.split())
        return f"element_at(array({options}), cast(pmod(xxhash64(id, {salt}), {len(words.split())}) + 1 as int))"

    capitals, mixed, hexadecimal, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "0123456789abcdef", "0123456789"
    syllables = "ber the ing tion an on er men les que ado ver sch ment".split()
    prose = "array_join(transform(sequence(1, 4), i -> element_at(array({}), cast(pmod(xxhash64(id, 90, i), {}) + 1 as int))), '')".format(", ".join(f"'{s}'" for s in syllables), len(syllables))
    secret_word, plain_word = one_of("password token secret api_key access_key auth_token passwd client_secret", 1), one_of("the and with for in of der die que les to was", 2)
    sign = "element_at(array('=', ': ', ' = \"', '=\"'), cast(pmod(xxhash64(id, 3), 4) + 1 as int))"
    rows = [
        (1, f"concat(if(id % 3 = 0, concat({secret_word}, {sign}), concat({plain_word}, ' ')), 'AKIA', {characters(capitals, 16, 16, 11)})"),
        (1, f"concat({secret_word}, {sign}, {characters(hexadecimal, 16, 48, 12)})"),
        (1, f"concat({secret_word}, {sign}, {characters(mixed, 14, 44, 13)})"),
        (1, f"concat({plain_word}, ' ', {one_of('ghp_ xoxb- sk_live_ AIza glpat-', 4)}, {characters(mixed, 24, 36, 14)})"),
        (0, f"concat({one_of('commit sha digest checksum revision', 5)}, {one_of(': = :', 6)}, {characters(hexadecimal, 32, 40, 15)})"),
        (0, f"concat({plain_word}, ' ', {characters(digits, 12, 19, 16)})"),
        (0, f"concat({secret_word}, {sign}, {one_of('changeme12345 your_token_here1 example-key-123456 password123456 xxxxxxxxxxxx1 test-secret-0000', 7)})"),
        (0, f"concat({plain_word}, ' ', {prose}, {characters(digits, 1, 3, 17)})"),
        (0, f"concat({one_of('file path in of', 8)}, ' /home/user', {characters(digits, 1, 2, 18)}, '/', {prose}, '/index', {characters(digits, 1, 2, 19)}, '.html')"),
        (0, f"concat({one_of('id uuid ref order', 9)}, ' ', {characters(hexadecimal, 8, 8, 20)}, '-', {characters(hexadecimal, 4, 4, 21)}, '-', {characters(hexadecimal, 12, 12, 22)})"),
        (0, f"concat({plain_word}, ' ', {characters(digits, 2, 3, 23)}, '.', {characters(digits, 3, 3, 24)}, '.', {characters(digits, 3, 3, 25)}, '.', {characters(digits, 2, 3, 26)})"),
    ]
    kind = f"case id % {len(rows)} " + " ".join(f"when {k} then {e}" for k, (_, e) in enumerate(rows)) + " end"
    label = f"case id % {len(rows)} " + " ".join(f"when {k} then {mark}" for k, (mark, _) in enumerate(rows)) + " end"
    return spark.range(size).selectExpr(f"{kind} as found", f"cast({label} as double) as label")


def described(found: Column) -> Column:
    """A finding as a struct of its text, its value and the word before it."""
    value = F.regexp_extract(found, VALUE, 0)
    word = F.regexp_extract(found, r"^([A-Za-z_-]+)[ =:\"']", 1)
    return F.struct(found.alias("found"), value.alias("value"), word.alias("word"))


def fit_forest(findings: DataFrame, trees: int = 20, depth: int = 6) -> str:
    """Train on ``found`` and ``label``; returns an SQL expression over the features for the share of trees that say 1."""
    rows = findings.filter("found is not null and label is not null").select(described(F.col("found")).alias("f"), "label")
    rows = rows.select("f.*", "label").filter("length(value) > 0").selectExpr("cast(label as double) as label", *[f"cast({e} as double) as {n}" for n, e in FEATURES.items()])
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, featureSubsetStrategy="sqrt").fit(vectors)
    return "(" + " + ".join(tree_expression(t.toDebugString, list(FEATURES)) for t in model.trees) + f") / {trees}"


def tree_expression(description: str, names: list[str]) -> str:
    """One decision tree as a CASE expression."""
    def node(lines: list[str]) -> str:
        line = lines.pop(0).strip()
        if line.startswith("Predict"):
            return f"{float(line.split(':')[1])}D"
        feature, limit = re.fullmatch(r"If \(feature (\d+) <= (.+)\)", line).groups()
        low = node(lines)
        lines.pop(0)  # the Else line
        return f"CASE WHEN {names[int(feature)]} <= {float(limit)}D THEN {low} ELSE {node(lines)} END"

    return node([x for x in description.splitlines()[1:] if x.strip()])


def with_findings(docs: DataFrame, forest: str, column: str = "findings", text_col: str = "text") -> DataFrame:
    """Add the candidates of every whole text: ``start`` (from 1; of the first equal one), ``word``, ``value``, ``chance``.

    Texts that are null, empty or without candidates get an empty array.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    spots = F.transform(found, lambda x: F.struct(F.position(x, text).alias("start"), described(x).alias("f")))
    return docs.withColumn(column, spots).withColumn(column, F.expr(f"transform(`{column}`, s -> struct(s.start, s.f.word, s.f.value, {rated('s.f', forest)} as chance))"))


def rated(row: str, forest: str) -> str:
    """The forest's expression for a struct with the fields ``found``, ``value`` and ``word``."""
    features = {n: re.sub(r"\b(value|found|word)\b(?!')", rf"{row}.\1", e) for n, e in FEATURES.items()}
    struct = ", ".join(f"'{n}', cast({e} as double)" for n, e in features.items())
    scored = re.sub(r"(?<=WHEN )(\w+)", r"r.\1", forest)
    return f"element_at(transform(array(named_struct({struct})), r -> {scored}), 1)"


def redacted(docs: DataFrame, forest: str, mark: str = "<secret>", least_chance: float = 0.5) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``mark``; all rows stay."""
    spots = free_name(docs, "secrets")
    secrets = F.expr(f"transform(filter(`{spots}`, s -> s.chance >= {least_chance}), s -> s.value)")
    cleaned = F.aggregate(secrets, F.col("text"), lambda text, value: F.replace(text, value, F.lit(mark)))
    return with_findings(docs, forest, spots).withColumn("text", cleaned).drop(spots)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidate in the documents, with the forest's chance that it is a credential and the verdict."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = with_findings(docs, fit_forest(starter_findings(spark))).select("doc_id", F.posexplode("findings").alias("number", "finding"))
    return found.select("doc_id", "number", "finding.*", (F.col("finding.chance") >= 0.5).alias("is_secret"))
