"""Credentials in texts: candidate strings, and a random forest that drops false positives.

Candidates are long words with a digit and, whatever their length and characters, values of a
vendor's form and values that follow the name of a credential. Those whose form or place settles
what they are (vendor prefixes, assignments to a password; addresses, plain numbers, placeholders,
common words) are the labelled findings. A forest learns from them with the candidate's length, character mix and transitions,
dictionary coverage, path and neighbouring words, and decides about all candidates. Everything runs as
DataFrame expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.graph import stored
from feedlens.sources.tables import table_path

#: Most labelled findings in training.
TRAINING_FINDINGS = 20000
#: Most words in the dictionary.
DICTIONARY = 300
SHORTEST = 12
MASK = "[secret]"

_NAMES = r"(?i)(password|passwd|pwd|secret|token|api_?key|access_?key|credential)"
_BETWEEN = r"""[\x00-\x20"'`<>,;]"""
#: Ends with the name of a credential and a mark of assignment.
_NAMED = _NAMES + r"\W*[=:]\s*$"
#: A credential's name, the mark and a value in one word, also as a parameter of an address.
_NAMED_VALUE = _NAMES[:4] + r"^(.*?" + _NAMES[4:].replace("(", "(?:") + r"\W*[=:])([^&]+)"
_ISSUED = r"^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[0-9A-Za-z]{20,}$|^xox[abprs]-|^sk-[0-9A-Za-z]{20,}$"
#: The same within a word, after a key and before closing marks.
_ISSUED_WORD = r"(?:^|[=:])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{20,}|sk-[0-9A-Za-z]{20,})[.!?)]*$|(?:^|[=:])xox[abprs]-"
_HARMLESS = r"(?i)@|://|^www\.|^[0-9.,:/+()-]+$|example|placeholder|changeme|x{6,}|^\W*$"
#: Could also be a word or a number of the text.
_ORDINARY = r"^.{1,7}$|^\p{L}?[\p{Ll}\W]*$|^[\d\W]*$"
_DIGESTS = r"(?i)(sha-?\d*|md5|commit|checksum|digest|uuid|isbn|doi)\W*$"


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Possible credentials: doc_id, word (its number), value, before, after and path."""
    words = F.split(F.coalesce("text", F.lit("")), _BETWEEN + "+")
    near = lambda i: F.concat_ws(" ", F.slice("words", F.greatest(i - 1, F.lit(1)), F.least(i, F.lit(2))))
    long = lambda w: (F.octet_length(w) >= SHORTEST) & w.rlike("[0-9]")
    follows = lambda i: (i > 0) & F.get("words", i - 1).rlike("[=:]$") & near(i).rlike(_NAMED)
    wanted = lambda w, i: (w != "") & (long(w) | w.rlike("[=:].") & w.rlike(_NAMED_VALUE) | w.rlike(_ISSUED_WORD) | follows(i))
    marked = F.filter(F.transform("words", lambda w, i: F.when(wanted(w, i), F.struct(
        i.alias("word"), w.alias("value"), F.when(i > 0, near(i)).otherwise("").alias("before"),
        F.coalesce(F.get("words", i + 1), F.lit("")).alias("after")))), lambda x: x.isNotNull())
    found = docs.select("doc_id", F.coalesce(F.col(path), F.lit("")).alias("path"), words.alias("words")).select(
        "doc_id", "path", marked.alias("found"))
    # Spark would repeat the split for every word in a filter it derives from an inner explode.
    found = found.select("doc_id", "path", F.explode_outer("found").alias("f")).where("f is not null").select("doc_id", "path", "f.*")
    key = r"^([\w.-]*[=:])(?!//)(.+)$"
    part = lambda i: F.when(F.col("value").rlike(_NAMED_VALUE), F.regexp_extract("value", _NAMED_VALUE, i)).when(
        F.col("value").rlike(key), F.regexp_extract("value", key, i))
    value = F.regexp_replace(F.coalesce(part(2), "value"), r"[.!?)]+$", "")
    return found.select(
        "doc_id", "path", F.col("word").cast("long").alias("word"), F.concat_ws(" ", "before", part(1)).alias("before"),
        value.alias("value"), "after").where(F.col("value") != "").where(
        long(F.col("value")) | F.col("value").rlike(_ISSUED) | F.col("before").rlike(_NAMED))


def _features(found: DataFrame, dictionary: list[str], common: Column) -> DataFrame:
    """The forest's inputs."""
    size = F.length("value")
    share = lambda pattern: F.regexp_count("value", F.lit(pattern)) / size
    covered = F.lit(0.0)
    if dictionary:
        covered = 1 - F.length(F.regexp_replace(F.lower("value"), "|".join(dictionary), "")) / F.length(F.lower("value"))
    inputs = {
        "length": size, "digits": share("[0-9]"), "upper": share("[A-Z]"), "lower": share("[a-z]"), "hex": share("[0-9a-f]"),
        "changes": share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]"),
        "distinct": F.size(F.array_distinct(F.split("value", ""))) / size,
        "coverage": covered, "common": common, "named": F.col("before").rlike(_NAMES), "assigned": F.col("before").rlike(r"[=:]\s*$"),
        "digest": F.col("before").rlike(_DIGESTS), "sentence": F.col("after").rlike(r"^[a-z]+$"),
        "trial_path": F.col("path").rlike(r"(?i)test|sample|example|fixture|doc"),
    }
    return found.select("*", *(F.coalesce(c.cast("double"), F.lit(0.0)).alias(f"x_{n}") for n, c in inputs.items()))


def score_secrets(docs: DataFrame, path: str = "source", findings: DataFrame | None = None) -> DataFrame:
    """All candidates of ``docs`` (doc_id, text and a path column) with ``score``, 0 to 1.

    ``findings`` are reviewed ones to learn from (value, before, after, path and label, 1 for a
    credential and 0 for a false alarm), in the form that ``candidates`` gives; those without a label
    are left out. Without ``findings`` the candidates whose form or place settles what they are serve
    as examples.

    Null and empty texts have no candidates. If the examples are all of one kind there is nothing to
    learn, and the score is what form and place say, or 0 where they say nothing. Repeated rows give
    repeated findings.
    """
    found = stored(candidates(docs, path), "candidates")
    words = F.explode(F.split(F.lower(F.concat_ws(" ", "before", "after")), " "))
    seen = found.select(words.alias("w")).groupBy("w").count().orderBy(F.desc("count"), "w")
    usual = [r["w"] for r in seen.where("w rlike '^[a-z]{4,}$'").limit(DICTIONARY).collect()]
    short = [r["w"] for r in seen.where("w rlike '^[a-z]{1,3}$'").limit(DICTIONARY).collect()]
    common = F.lower("value").isin(usual + short)
    harmless = F.col("value").rlike(_HARMLESS) | F.col("before").rlike(_DIGESTS) | common
    label = F.when(F.col("value").rlike(_ISSUED), 1.0).when(harmless, 0.0).when(F.col("before").rlike(_NAMED), 1.0)
    found = stored(_features(found, usual, common).withColumn("label", label), "findings")

    examples, key = found, ("doc_id", "word")
    if findings is not None:
        near = (F.coalesce(c, F.lit("")).alias(c) for c in ("before", "after", "path"))
        reviewed = findings.select(F.nullif("value", F.lit("")).alias("value"), *near, F.col("label").cast("double"))
        reviewed = reviewed.where("value is not null and label in (0, 1)")
        examples, key = stored(_features(reviewed, usual, common), "reviewed"), ("value", "before", "path")
    examples = examples.where("label is not null")
    kinds = dict(examples.groupBy("label").count().collect())
    if len(kinds) < 2:
        return found.withColumn("score", F.coalesce("label", F.lit(0.0)))
    share = min(1.0, TRAINING_FINDINGS / sum(kinds.values()))
    inputs = VectorAssembler(inputCols=[c for c in found.columns if c.startswith("x_")], outputCol="features")
    chosen = F.pmod(F.xxhash64(*key), F.lit(1 << 20)) < int(share * (1 << 20))
    weight = F.when(F.col("label") == 1, kinds[0.0] / kinds[1.0]).otherwise(1.0)
    sample = inputs.transform(examples.where(chosen if share < 1 else F.lit(True)).withColumn("weight", weight))
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=5, weightCol="weight").fit(sample.select("features", "label", "weight"))
    scored = forest.transform(inputs.transform(found))
    return scored.withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def mask_secrets(docs: DataFrame, path: str = "source", least: float = 0.5, findings: DataFrame | None = None) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced; other rows and columns stay as they are.

    A credential that could be an ordinary word or number is replaced only after a credential's
    name, any other wherever it stands in its text. Texts are told apart by a 64-bit hash, so null
    and repeated ids do not matter. ``findings`` are those of ``score_secrets``.
    """
    key = F.xxhash64(F.col("text").cast("string"))
    texts = docs.select(key.alias("doc_id"), "text", path)
    secrets = score_secrets(texts, path, findings).where(F.col("score") >= least).groupBy(F.col("doc_id").alias("key")).agg(
        F.sort_array(F.collect_set("value"), False).alias("secrets"))
    masked = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"), "text", key.alias("key")).join(
        stored(secrets, "secrets"), "key", "left")
    place = lambda secret: F.concat(
        F.lit(_NAMES + rf"(\W*[=:]{_BETWEEN}*)\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
    hide = lambda text, secret: F.when(
        secret.rlike(_ORDINARY), F.regexp_replace(text, place(secret), F.lit("$1$2" + MASK))).otherwise(F.replace(text, secret, F.lit(MASK)))
    text = F.when(F.col("secrets").isNull(), F.col("text")).otherwise(F.aggregate("secrets", F.col("text"), hide)).alias("text")
    return masked.select(*(text if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in every document: place, score, first characters and fingerprint."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "source")
    return score_secrets(docs).where("score >= 0.5").select(
        "doc_id", "word", "score", F.concat(F.left("value", F.least(F.lit(4), F.floor(F.length("value") / 3))), F.lit("...")).alias("preview"),
        F.sha2("value", 256).alias("fingerprint"))
