"""Secret scanning: candidates by pattern, false positives by a random forest.

Everything runs as DataFrame and SQL functions.  The forest sees how long a
candidate is, how often its characters change class, how much of it frequent
words cover, where the text comes from, and which words stand beside it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votedelta.functions.sql import literal
from votedelta.llm.tables import stored

#: Runs of at least 16 key characters with a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}"
#: What settles a finding without a model: keys with a fixed format or an
#: assignment to a telling name are secrets, plain numbers are not.
SURE_SECRET = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk_live_[0-9A-Za-z]{24,})$"
NAMES = "(?i:password|passwd|secret|token|api_?key)"
SECRET_NAME = NAMES + r"\W{0,4}$"
NO_SECRET = r"^([0-9-]+|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})$"
#: Any value assigned to such a name: up to the closing quote, else up to white
#: space or the marks that end a clause before it.
ASSIGNMENT = NAMES + r"""["'`\]]{0,2}[ \t]{0,3}(?:=>|:=|={1,3}|:)[ \t]{0,3}"""
ASSIGNED = (r"""(?<=[=:>\s"'`])(?:(?<=""" + ASSIGNMENT + r"""(["'`]))(?!\1)[^\r\n]+?(?=(?<!\\)\1)|(?<=""" + ASSIGNMENT
            + r"""["'`]?)(?!(?<=[=:])[=>])(?![\s"'`])\S+?(?=["'`,;.)\]}]{0,3}(?:\s|$)))""")
NUMBERS = ["length", "digit_share", "upper_share", "changes", "distinct_share", "covered"]


def frequent_words(docs: DataFrame, words: int = 400) -> list[str]:
    """The most frequent words of at least four letters a-z over all texts."""
    found = docs.select(F.expr("explode(regexp_extract_all(lower(text), '[a-z]{4,}', 0)) as word")).where("length(word) <= 20")
    return [r.word for r in found.groupBy("word").count().orderBy(F.desc("count"), "word").limit(words).collect()]


def _places(pattern: str) -> str:
    """SQL for all matches in ``text``, each with its position from 1."""
    rule = literal(pattern)
    return (f"aggregate(zip_with(regexp_extract_all(text, {rule}, 0), split(text, {rule}, -1), (c, gap) -> struct(c as c, length(gap) as gap)), "
            "named_struct('at', 1, 'found', cast(array() as array<struct<c:string,at:int>>)), (done, x) -> named_struct("
            "'at', done.at + x.gap + coalesce(length(x.c), 0), "
            "'found', if(x.c is null, done.found, concat(done.found, array(named_struct('c', x.c, 'at', done.at + x.gap))))), done -> done.found)")


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``path`` (the source), ``candidate``, its ``position`` from 1,
    and the text ``before`` and ``after`` it, for every place of a candidate: a
    run of key characters, or any value assigned to a telling name.  Null and
    empty texts have none."""
    assigned = f"filter({_places(ASSIGNED)}, x -> not x.c rlike {literal('^' + CANDIDATE + '$')})"
    parts = (f"transform(concat({_places(CANDIDATE)}, {assigned}), x -> named_struct("
             f"'candidate', x.c, 'position', x.at, 'before', substring(text, greatest(x.at - 40, 1), least(x.at - 1, 40)), "
             f"'after', substring(text, x.at + length(x.c), 40)))")
    return docs.selectExpr("doc_id", "coalesce(source, '') as path", f"inline({parts})")


def with_features(found: DataFrame, words: list[str]) -> DataFrame:
    """Add what the forest reads."""
    shape = ("regexp_replace(regexp_replace(regexp_replace(regexp_replace(candidate, '[a-z]+', 'a'), '[A-Z]+', 'A'), '[0-9]+', '0'), "
             "'[^aA0]+', '-')")
    cover = ("length(regexp_replace(lower(candidate), " + literal("|".join(sorted(words, key=lambda w: (-len(w), w)))) + ", ''))") if words else "length(candidate)"
    size = "length(candidate)"
    return found.selectExpr(
        "*", f"double({size}) as length", f"length(regexp_replace(candidate, '[^0-9]', '')) / {size} as digit_share",
        f"length(regexp_replace(candidate, '[^A-Z]', '')) / {size} as upper_share", f"length({shape}) / {size} as changes",
        f"size(array_distinct(split(candidate, ''))) / {size} as distinct_share", f"1 - {cover} / {size} as covered",
        r"""array(concat('path:', path), concat('before:', lower(regexp_extract(before, '([A-Za-z]+)[^A-Za-z]*$', 1))),
            concat('mark:', regexp_extract(before, '(\\S?)\\s*$', 1)), concat('after:', lower(regexp_extract(after, '^[^A-Za-z]*([A-Za-z]+)', 1)))) as beside""")


def sure_labels(found: DataFrame) -> DataFrame:
    """Findings that their format alone settles, with ``label`` 1 or 0."""
    rule = (f"case when candidate rlike {literal(SURE_SECRET)} or before rlike {literal(SECRET_NAME)} then 1D "
            f"when candidate rlike {literal(NO_SECRET)} then 0D end")
    return found.withColumn("label", F.expr(rule)).where("label is not null")


def train(labelled: DataFrame, sample_rows: int = 20_000, trees: int = 30) -> PipelineModel | None:
    """Fit the forest on findings with features and ``label``; at most about
    ``sample_rows`` of them.  Without both labels there is no model."""
    counts = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    share = min(1.0, sample_rows / sum(counts.values()))
    chosen = labelled.where(F.expr(f"pmod(xxhash64(doc_id, candidate), 1000000) < {int(share * 1_000_000)}"))
    rare = sum(counts.values()) / 2
    weight = " ".join(f"when label = {k} then {rare / n}D" for k, n in counts.items())
    steps = [HashingTF(inputCol="beside", outputCol="words", numFeatures=256, binary=True),
             VectorAssembler(inputCols=[*NUMBERS, "words"], outputCol="features"),
             RandomForestClassifier(numTrees=trees, maxDepth=8, seed=7, weightCol="weight", featureSubsetStrategy="onethird")]
    return Pipeline(stages=steps).fit(chosen.withColumn("weight", F.expr(f"case {weight} end")))


def scan(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Candidates of every whole text with ``score`` (0 to 1) and ``is_secret``.

    ``docs`` has doc_id, text and source.  ``labelled`` holds reviewed findings
    (the columns of ``candidates`` and ``label``); by default the findings that
    ``sure_labels`` settles serve as such.  The secret itself is not returned,
    only its first characters (a quarter, at most four) and its SHA-256 digest.  If there are no
    labels of both kinds, every candidate scores 1, so none is lost.  Repeated
    rows are reported each; other columns are not read.
    """
    words = frequent_words(docs)
    found = stored(with_features(candidates(docs), words))
    model = train(with_features(labelled, words) if labelled is not None else sure_labels(found))
    scored = (model.transform(found).withColumn("score", vector_to_array("probability")[1]) if model
              else found.withColumn("score", F.lit(1.0)))
    return scored.selectExpr("doc_id", "position", "int(length) as length", "left(candidate, least(4, int(length / 4))) as starts_with",
                             "sha2(candidate, 256) as candidate_sha256", "score", "score >= 0.5 as is_secret")
