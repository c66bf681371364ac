"""Credentials in texts: candidates by shape, false ones removed by a random forest.

Everything runs in DataFrame expressions and MLlib.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from tessera.session import checkpoint_dir

#: Names right before a value that credentials are given under.
CREDENTIAL = r"(?i)(?:secret|token|passw(?:or)?d|passwd|pwd|api[_-]?key|access[_-]?key|private[_-]?key|credential|bearer|auth)[\w-]*"
CREDENTIAL_NAMES = CREDENTIAL + r"\W*$"
#: A value assigned to such a name: up to its closing quote or white space, without punctuation after it.
ASSIGNED_VALUES = CREDENTIAL + r"""["'`\])]*\s*[=:]+>?\s*["'`]?((?<=")[^"\s]+|(?<=')[^'\s]+|(?<=`)[^`\s]+|[^\s"'`&]*[^\s"'`&,;:.(){}\[\]<>=])"""
#: Names right before digests, ids and examples, which look like credentials.
HARMLESS_NAMES = r"(?i)(sha-?\d*|md5|checksum|digest|commit|revision|uuid|guid|example|sample|dummy|placeholder|build|version)[\w-]*\W*$"
#: Places where credentials are usually made up.
HARMLESS_PATHS = r"(?i)(test|example|sample|fixture|mock|docs?/|\.lock$|\.md$)"
#: How keys begin that well-known services issue.
ISSUED_KEYS = r"^(AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abpr]-|[sr]k_live_)"
#: The same keys inside a text, with or without digits.
ISSUED_FORMATS = r"(?<![A-Za-z0-9])((?:AKIA|ASIA)[A-Z0-9]{16}|(?:AIza|gh[pousr]_|glpat-|xox[abpr]-|[sr]k_live_)[A-Za-z0-9_-]{8,})(?![A-Za-z0-9])"
#: What lies between the first and the last line of a private key.
PRIVATE_KEYS = r"(?s)-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(.*?)-----END [A-Z ]*PRIVATE KEY"

FEATURES = ["length", "digit_share", "upper_share", "symbol_share", "transitions", "distinct_share", "dictionary_share",
            "harmless_path", "credential_near", "harmless_near", "assigned", "quoted", "in_private_key"]


#: Words of letters only. Letters inside longer strings, such as keys and paths, are none.
LONE_WORDS = r"(?<![\p{L}\p{N}_+/=~-])(\p{L}{3,}+)(?![\p{N}_+/=~-])"


def frequent_words(docs: DataFrame, text_col: str = "text", keep: int = 20_000) -> DataFrame:
    """The ``keep`` lower-case words of three letters or more that most distinct texts hold; ties by spelling."""
    text = F.col(text_col).cast("string")
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(LONE_WORDS), F.lit(1)))
    texts = docs.select(F.md5(text).alias("same"), words.alias("words")).groupBy("same").agg(F.first("words").alias("words"))
    return texts.select(F.explode("words").alias("word")).groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(keep).select("word")


def secret_candidates(docs: DataFrame, dictionary: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      path_col: str = "source", least_length: int = 16) -> DataFrame:
    """One row per candidate: ``id``, the number ``word_at`` of its word, ``candidate``, ``before`` and the features.

    A candidate is a run of at least ``least_length`` characters as keys and tokens have them, with a digit; a key in
    the format of a well-known issuer; any value assigned to a credential name, up to white space; or a base64 line of
    a private key, of any length.
    """
    def near(i: Column) -> Column:
        earlier = [F.when(i >= n, F.get("words", i - n)) for n in (3, 2, 1)]
        return F.struct(i.alias("word_at"), F.concat_ws(" ", *earlier).alias("earlier"), F.get("words", i).alias("word"))

    shape = rf"([A-Za-z0-9+/_.~-]{{{least_length},}}=*)"
    follows = lambda i: F.when(i > 0, F.get("words", i - 1)).rlike(r"[=:]>?[\"'`]?$")
    numbered = F.transform("words", lambda w, i: F.when(
        ((F.length(w) >= least_length) & w.rlike("[0-9]")) | w.rlike(r"[=:]>?[\"'`]?[^\s=:>\"'`]") | F.coalesce(follows(i), F.lit(False)) | w.rlike(ISSUED_FORMATS)
        | F.array_contains("key_lines", w), i))
    text = F.col(text_col).cast("string")
    # In source code, line ends may be written as \n.
    keys = F.when(F.contains(text, F.lit("PRIVATE KEY")), F.regexp_extract_all(text, F.lit(PRIVATE_KEYS), F.lit(1)))
    lines = F.filter(F.split(F.array_join(keys, "\n"), r"(?:[\x20\x09-\x0D]|\\[rn])+"), lambda x: x.rlike("^[A-Za-z0-9+/]+=*$"))
    words = docs.select(
        F.col(id_col).alias("id"), F.col(path_col).cast("string").alias("path"),
        F.split(text, r"[\x20\x09-\x0D]+").alias("words"), F.coalesce(lines, F.array().cast("array<string>")).alias("key_lines"))
    hits = words.select("id", "path", "key_lines", F.explode(F.transform(F.array_compact(numbered), near)).alias("hit")).select("id", "path", "key_lines", "hit.*")
    every = lambda text, pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    # Only a name right before the word is put in front of it, so that all values found lie in the word.
    value = every(F.concat_ws(" ", F.regexp_extract("earlier", CREDENTIAL_NAMES, 0), "word"), ASSIGNED_VALUES)
    value = F.filter(value, lambda v: F.contains("word", v))
    others = F.array_union(F.filter(every("word", shape), lambda c: c.rlike("[0-9]")), every("word", ISSUED_FORMATS))
    # A part of an assigned value is no candidate of its own.
    others = F.filter(others, lambda c: ~F.exists(value, lambda v: F.contains(v, c)))
    # A word may hold a whole key whose line ends are written out.
    own_lines = F.filter("key_lines", lambda x: (x == F.col("word")) | ((F.length(x) >= least_length) & F.contains("word", x)))
    others = F.filter(others, lambda c: ~F.exists(own_lines, lambda x: F.contains(c, x)))
    found = hits.select("*", F.posexplode(F.array_union(F.array_union(own_lines, value), others)).alias("nth", "candidate"))
    c, size = F.col("candidate"), F.length("candidate")
    before = F.expr("concat_ws(' ', earlier, substring_index(word, candidate, 1))")
    featured = found.select(
        "id", "word_at", "nth", "candidate", before.alias("before"),
        size.cast("double").alias("length"),
        (F.regexp_count(c, F.lit("[0-9]")) / size).alias("digit_share"),
        (F.regexp_count(c, F.lit("[A-Z]")) / size).alias("upper_share"),
        (F.regexp_count(c, F.lit("[^A-Za-z0-9]")) / size).alias("symbol_share"),
        (F.regexp_count(c, F.lit(r"[0-9](?=[^0-9])|[a-z](?=[^a-z])|[A-Z](?=[^A-Z])")) / size).alias("transitions"),
        (F.size(F.array_distinct(F.split(c, ""))) / size).alias("distinct_share"),
        F.coalesce(F.col("path").rlike(HARMLESS_PATHS), F.lit(False)).cast("double").alias("harmless_path"),
        before.rlike(CREDENTIAL_NAMES).cast("double").alias("credential_near"),
        before.rlike(HARMLESS_NAMES).cast("double").alias("harmless_near"),
        before.rlike(r"[=:]>?\s*[\"'`]?$").cast("double").alias("assigned"),
        before.rlike(r"[\"'`]$").cast("double").alias("quoted"),
        F.array_contains("key_lines", c).cast("double").alias("in_private_key"))
    # The dictionary has a bounded number of words, so it may be sent to every task.
    runs = featured.select("candidate").distinct().select(
        "candidate", F.explode(F.regexp_extract_all(F.lower("candidate"), F.lit("([a-z]{3,})"), F.lit(1))).alias("word"))
    covered = runs.join(F.broadcast(dictionary), "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("covered"))
    return featured.join(covered, "candidate", "left").withColumn("dictionary_share", F.coalesce(F.col("covered") / F.col("length"), F.lit(0.0))).drop("covered")


def labelled_by_rule(candidates: DataFrame) -> DataFrame:
    """Candidates whose surroundings or shape settle the matter, with ``label`` 1 (a secret) or 0.

    Lines of private keys, values assigned to a credential name and keys in the format of a well-known issuer are secrets, whatever words they hold. Plain numbers,
    values named as digests or examples, and other values made of dictionary words aren't, nor are unnamed paths and
    the like, which seldom change between digits, small and capital letters. All others are left out.
    """
    named = (F.col("assigned") == 1) & (F.col("credential_near") == 1)
    secret = (named | F.col("candidate").rlike(ISSUED_KEYS)) & (F.col("digit_share") < 1)
    harmless = (F.col("digit_share") + F.col("symbol_share") >= 1) | (F.col("harmless_near") == 1) | (F.col("dictionary_share") >= 0.5) | (
        (F.col("credential_near") == 0) & (F.col("symbol_share") > 0) & (F.col("assigned") == 0) & (F.col("transitions") < 0.35))
    return candidates.withColumn("label", F.when((F.col("in_private_key") == 1) | (secret & (F.col("harmless_near") == 0)), 1.0).when(harmless, 0.0)).where("label is not null")


def fit_secret_filter(labelled: DataFrame, most_rows: int = 20_000, trees: int = 40, depth: int = 8, seed: int = 1) -> PipelineModel | None:
    """A random forest over the features of labelled findings; at most ``most_rows`` of each label are used.

    None if the findings don't show both labels.
    """
    rows = [labelled.where(F.col("label") == label).orderBy(F.xxhash64("candidate", "before"), "candidate", "before").limit(most_rows) for label in (0.0, 1.0)]
    train = rows[0].unionByName(rows[1]).select("label", *FEATURES).cache()
    try:
        if train.select("label").distinct().count() < 2:
            return None
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featuresCol="features", labelCol="label")
        return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(train)
    finally:
        train.unpersist()


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str = "source", least_probability: float = 0.5) -> DataFrame:
    """One row per candidate: the document, ``word_at``, ``candidate``, ``probability`` and ``is_secret``.

    ``labelled`` holds reviewed findings, as ``secret_candidates`` gives them, with a ``label``. Without
    it, the candidates that rules settle are the training data, and the forest decides on all. If these show
    one label only, there is nothing to learn from: the probability is null, and the rules decide. Lines of a private
    key are secrets in any case.

    Null and empty texts have no candidates. Repeated rows give repeated findings once per position.
    A null path is no evidence. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    candidates = secret_candidates(docs, frequent_words(docs, text_col), id_col, text_col, path_col).checkpoint()
    model = fit_secret_filter(labelled if labelled is not None else labelled_by_rule(candidates))
    if model:
        scored = model.transform(candidates).withColumn("probability", vector_to_array("probability")[1])
        verdict = F.col("probability") >= least_probability
    else:
        scored = candidates.withColumn("probability", F.lit(None).cast("double"))
        verdict = (F.col("assigned") == 1) & (F.col("credential_near") == 1)
    verdict = verdict | (F.col("in_private_key") == 1)
    return scored.select(F.col("id").alias(id_col), "word_at", "candidate", "probability", verdict.alias("is_secret"))


def redact_secrets(docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with every secret of the findings replaced by ``mark``; all rows and columns stay.

    A secret of fewer than 16 characters may be an ordinary word elsewhere, so it is replaced only where it is assigned
    or fills a line.
    """
    secrets = (
        findings.where("is_secret").groupBy(F.col(id_col).alias("_id"))
        .agg(F.sort_array(F.collect_set("candidate"), asc=False).alias("_secrets"))
    )
    literal = lambda secret: F.concat(F.lit(r"\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    plain = mark.replace("\\", r"\\").replace("$", r"\$")

    def hide(text: Column, secret: Column) -> Column:
        assigned = F.concat(F.lit(r"([=:]>?\s*[\"'`]?|[\r\n][\x20\t]*(?=\S+\s*[\r\n]))"), literal(secret), F.lit(r"(?![A-Za-z0-9])"))
        return F.when(F.length(secret) >= 16, F.replace(text, secret, F.lit(mark))).otherwise(F.regexp_replace(text, assigned, F.lit("$1" + plain)))

    redacted = F.aggregate("_secrets", F.col(text_col).cast("string"), hide)
    return docs.join(secrets, docs[id_col].eqNullSafe(secrets["_id"]), "left").withColumn(
        text_col, F.when(F.col("_secrets").isNull(), F.col(text_col)).otherwise(redacted)).drop("_id", "_secrets")
