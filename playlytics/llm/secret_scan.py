"""Secrets in texts: candidate strings, judged by a random forest.

Long strings of key characters are candidates, without a name that is assigned to
them as in ``API_TOKEN=...``.  Most are no secrets: long words, card numbers,
version strings, file names, placeholders.  A random forest
judges each by its length, how its characters alternate, how much of it common
words cover, the path it was found under and the words around it.

The forest learns from labelled findings.  Where none are given, findings that
leave no doubt label themselves (``evident_label``), and the forest learns from at most
``max_findings`` of them.  The verdict on every finding is the forest's.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlytics.llm.storage import stored

# "=" only pads the end of a key; a string before "=" and a value is the value's name.
CANDIDATE = r"(?<![A-Za-z0-9_+/-])(?=[_+/-]*+[A-Za-z0-9])[A-Za-z0-9_+/-]{16,}+(?!=[\"']?[A-Za-z0-9_+/-])={0,2}"
CONTEXT_CHARS = 60
MARK = "\u0001"
REDACTED = "[SECRET]"

# Names that a value is given when it is a credential.
CREDENTIAL_NAME = r"(?i)(token|secret|passw(or)?d|pwd|api[_-]?key|access[_-]?key|private[_-]?key|auth|bearer|credential)s?"

# Formats that services give their keys, known without any name before them.
KEY_FORMAT = (
    r"^(gh[opsur]_[A-Za-z0-9]{36}|github_pat_[A-Za-z0-9_]{40}|glpat-[A-Za-z0-9_-]{20}|npm_[A-Za-z0-9]{36}|(AKIA|ASIA)[A-Z0-9]{16}$"
    r"|AIza[A-Za-z0-9_-]{35}|[rs]k_(live|test)_[A-Za-z0-9]{16}|xox[abprs]-[0-9]+-[A-Za-z0-9-]{10})"
)

# What words, numbers and names made of them never have: letters beside digits, or capitals within a word.
UNLIKE_WORDS = "[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]|[A-Z]{2}[a-z]"

# What stands before digests and file data, which look like keys.
DIGEST_NAME = r"(?i)(\b(commit|revision|sha-?[0-9]*|md5|checksum|digest|integrity|etag|hash)[\"']?\s*[=: ]\s*[\"']?|base64,)$"
UUID = "(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"

# Common words of identifiers, file names and placeholders.
COMMON_WORDS = (
    "the", "and", "for", "with", "that", "this", "not", "you", "are", "from",
    "test", "example", "sample", "dummy", "demo", "file", "image", "data", "page", "index",
    "name", "user", "item", "list", "type", "value", "version", "release", "build", "part",
    "http", "https", "www", "com", "org", "net", "html", "json", "node", "class",
    "ing", "tion", "ment", "able", "ness", "pre", "con", "com", "inter", "over",
)

FEATURES = {
    "length": lambda c: F.length(c),
    "letter_digit_changes": lambda c: F.regexp_count(c, F.lit("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")) / F.length(c),
    "case_changes": lambda c: F.regexp_count(c, F.lit("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])")) / F.length(c),
    "vowel_changes": lambda c: F.regexp_count(c, F.lit("(?i)(?<=[aeiou])(?=[b-df-hj-np-tv-z])")) / F.length(c),
    "digits": lambda c: F.regexp_count(c, F.lit("[0-9]")) / F.length(c),
    "signs": lambda c: F.regexp_count(c, F.lit("[_+/=-]")) / F.length(c),
    "beyond_hex": lambda c: F.regexp_count(c, F.lit("[G-Zg-z]")) / F.length(c),
    "different": lambda c: F.size(F.array_distinct(F.split(c, ""))),
    "word_cover": lambda c: 1 - F.length(F.regexp_replace(F.lower(c), "|".join(COMMON_WORDS), "")) / F.length(c),
}


def find_candidates(documents: DataFrame) -> DataFrame:
    """Every candidate in the whole texts: doc_id, text_hash, path, candidate, before, after, start.

    ``start`` is its place in characters from 0; ``before`` and ``after`` are the
    neighbouring characters.  The text is marked around candidates and split at
    the marks, so candidates are the pieces with an odd place.
    """
    clean = F.translate("text", MARK, " ")
    pieces = F.split(F.regexp_replace(clean, f"({CANDIDATE})", f"{MARK}$1{MARK}"), MARK)
    marked = documents.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.col("source").alias("path"), pieces.alias("pieces")
    )
    rows = marked.withColumn("row", F.monotonically_increasing_id())

    def finding(i: Column) -> Column:
        before = F.get("pieces", i - 1)
        return F.struct(
            F.get("pieces", i).alias("candidate"),
            F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(F.get("pieces", i + 1), F.lit(CONTEXT_CHARS)).alias("after"),
            i.alias("place"),
            F.length(before).alias("gap"),
        )

    places = F.sequence(F.lit(1), F.size("pieces") - 2, F.lit(2))
    found = rows.select("row", "doc_id", "text_hash", "path", F.explode(F.transform(places, finding)).alias("f")).select("*", "f.*")
    passed = F.sum(F.col("gap") + F.length("candidate")).over(Window.partitionBy("row").orderBy("place"))
    start = (passed - F.length("candidate")).cast("int").alias("start")
    return found.select("doc_id", "text_hash", "path", "candidate", "before", "after", start)


def evident_label(candidate: Column, before: Column) -> Column:
    """1 for a known key format or a mixed string assigned to a credential's name, 0 for what is plainly harmless; else null.

    Harmless are digits alone, words and numbers that are not assigned to such a
    name, and, with no such name nearby, placeholders, digests, file data and UUIDs.
    """
    named = before.rlike(CREDENTIAL_NAME)
    assigned = before.rlike(CREDENTIAL_NAME + r"[\"']?\s*(=|:|=>)\s*[\"']?$")
    placeholder = F.lower(candidate).rlike("example|sample|dummy|test")
    letters = candidate.rlike("[A-Za-z]")
    mixed = letters & (candidate.rlike("[0-9]") | (FEATURES["case_changes"](candidate) > 0.3)) & ~placeholder
    harmless = (~assigned & ~candidate.rlike(UNLIKE_WORDS)) | (~named & (placeholder | before.rlike(DIGEST_NAME) | candidate.rlike(UUID)))
    return F.when(candidate.rlike(KEY_FORMAT) | (assigned & mixed), 1).when(~letters | harmless, 0)


def with_features(findings: DataFrame) -> DataFrame:
    """Add the vector ``features`` to findings with candidate, before, after and path."""
    candidate, before, after = F.col("candidate"), F.coalesce("before", F.lit("")), F.coalesce("after", F.lit(""))
    path = F.coalesce(F.col("path"), F.lit(""))
    near = {
        "credential_name": before.rlike(CREDENTIAL_NAME).cast("double"),
        "assigned": before.rlike(r"(=|:|=>)\s*[\"']?$").cast("double"),
        "quoted": (before.rlike("[\"']$") & after.rlike("^[\"']")).cast("double"),
        "word_before": F.pmod(F.xxhash64(F.lower(F.regexp_extract(before, r"([\p{L}]+)[^\p{L}]*$", 1))), F.lit(64)),
        "word_after": F.pmod(F.xxhash64(F.lower(F.regexp_extract(after, r"^[^\p{L}]*([\p{L}]+)", 1))), F.lit(64)),
        "known_format": candidate.rlike(KEY_FORMAT).cast("double"),
        "digest_name": before.rlike(DIGEST_NAME).cast("double"),
        "trial_path": path.rlike("(?i)test|example|sample|doc").cast("double"),
        "code_path": path.rlike(r"(?i)\.(env|ini|cfg|conf|ya?ml|json|py|js|java|go|sh|tf)$").cast("double"),
    }
    columns = {name: made(candidate).cast("double") for name, made in FEATURES.items()} | {k: v.cast("double") for k, v in near.items()}
    wide = findings.select("*", F.struct(*[v.alias(k) for k, v in columns.items()]).alias("made"))
    flat = wide.select("*", *[F.col(f"made.{k}").alias(f"feature_{k}") for k in columns])
    return VectorAssembler(inputCols=[f"feature_{k}" for k in columns], outputCol="features").transform(flat).drop("made", *[f"feature_{k}" for k in columns])


def training_sample(found: DataFrame, max_findings: int) -> DataFrame:
    """``features`` and ``label`` of at most ``max_findings`` labelled findings, half of them for each label.

    A finding that comes several times after the same words counts once, so a
    passage copied many times cannot crowd out the others.
    """
    one_place = F.struct("path", "after")
    different = found.where("label is not null").groupBy("candidate", "before").agg(F.min_by("features", one_place).alias("features"), F.min("label").alias("label"))
    different = stored(different, "different-findings")
    order = [F.xxhash64("candidate", "before"), "candidate", "before"]
    secret, harmless = (different.where(F.col("label") == label).orderBy(*order).limit(max_findings // 2) for label in (1, 0))
    return secret.unionAll(harmless).select("features", "label")


def scan_secrets(documents: DataFrame, findings: DataFrame | None = None, max_findings: int = 20_000, least_chance: float = 0.5) -> DataFrame:
    """Secrets in ``documents``: doc_id, text_hash, secret, start, chance.

    ``findings`` are labelled rows: candidate, before, after, path and label (1 or
    0).  When all labels agree there is nothing to learn, and every candidate gets
    that label; without any label every candidate counts as a secret.  Null and
    empty texts hold none, repeated rows are reported each, and an empty table
    gives an empty result.
    """
    found = find_candidates(documents)
    evident = evident_label(F.col("candidate"), F.col("before")) if findings is None else F.lit(None)
    found = stored(with_features(found.withColumn("label", evident.cast("double"))), "secret-candidates")
    if findings is None:
        labelled = training_sample(found, max_findings)
    else:
        labelled = with_features(findings).select("features", F.col("label").cast("double").alias("label")).where("label is not null")
    kinds = [r["label"] for r in labelled.select("label").distinct().collect()]
    if len(kinds) > 1:
        forest = RandomForestClassifier(numTrees=24, maxDepth=6, seed=7, minInstancesPerNode=1).fit(labelled)
        judged = forest.transform(found).withColumn("chance", vector_to_array("probability")[1])
    else:
        judged = found.withColumn("chance", F.lit(kinds[0] if kinds else 1.0))
    return judged.where(F.col("chance") >= least_chance).select("doc_id", "text_hash", F.col("candidate").alias("secret"), "start", "chance")


def redact_secrets(documents: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """``documents`` with every secret replaced in ``text``; all rows and columns stay.

    ``n_chars``, where present, is counted anew for changed texts.  Findings meet
    their row by doc_id and text, so rows without a doc_id, or that share one, are
    cleaned as well.  Longer secrets go first: one may hold another.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")
    secrets = (
        scan_secrets(documents, findings)
        .groupBy(F.struct("doc_id", "text_hash").alias("place"))
        .agg(F.sort_array(F.collect_set(F.struct(F.length("secret").alias("size"), "secret")), asc=False)["secret"].alias("secrets"))
    )
    placed = documents.select(row, F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("place"))
    joined = placed.join(stored(secrets, "document-secrets"), "place", "left")  # of known size, mostly small
    text = F.aggregate("secrets", F.col("document.text"), lambda text, secret: F.replace(text, secret, F.lit(REDACTED)))
    cleaned = {"text": text}
    if "n_chars" in documents.columns:
        cleaned["n_chars"] = F.length(text).cast(documents.schema["n_chars"].dataType)
    untouched = F.col("secrets").isNull()
    columns = [F.col(f"document.`{c}`") for c in documents.columns]
    return joined.select(*[F.when(untouched, old).otherwise(cleaned[c]).alias(c) if c in cleaned else old for c, old in zip(documents.columns, columns, strict=True)])
