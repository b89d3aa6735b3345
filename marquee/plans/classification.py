"""Classification jobs over the labelled pages.

Every job parses the page lines once (see :mod:`marquee.sources.pages`), keeps the
parsed examples persisted while models iterate over them, and returns a
DataFrame.  Repeated lines stay separate examples.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import features as feat
from marquee.operators import linear, metrics
from marquee.operators.bayes import fit_naive_bayes as fit_bayes_model
from marquee.operators.ordering import contiguous_block, global_position
from marquee.operators.tree import fit_decision_tree as fit_tree_model
from marquee.operators.tree import predict_tree
from marquee.session import new_run_path, run_concurrently
from marquee.sources.pages import (load_examples, parse_examples, quarantined_lines, read_page_lines,
                                   split_lines)

GD_ITERATIONS = 10
SVM_REG = 0.01
# Independent small fits submitted together.
FIT_CONCURRENCY = 5


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_examples(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)


def _one_row(spark: SparkSession, row: dict, schema: str) -> DataFrame:
    names = [f.strip().split(" ")[0] for f in schema.split(",")]
    return spark.createDataFrame([tuple(row[n] for n in names)], schema)


# --- ingest -----------------------------------------------------------------

def labeled_pages_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse labelled page lines, quarantine the ones that do not parse, write both tables.

    Returns the written examples table: line_id, page_id, category, label, features.
    """
    split = split_lines(read_page_lines(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    examples_path = new_run_path(spark, "page_examples", out_dir)
    quarantine_path = new_run_path(spark, "page_quarantine", out_dir)
    parse_examples(split).write.mode("errorifexists").parquet(examples_path)
    quarantined_lines(split).write.mode("errorifexists").parquet(quarantine_path)
    split.unpersist()
    return spark.read.parquet(examples_path)


# --- feature preparation ----------------------------------------------------

def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories numbered from 0 in code-point order, with example counts."""
    ex = _examples(spark, data_dir)
    idx = feat.fit_category_index(ex)
    return feat.category_index_table(ex, idx).select(
        "category", F.col("category_idx").cast("int"), F.col("n_examples").cast("bigint"))


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each example's features prefixed by a full one-of-C encoding of its category."""
    ex = _examples(spark, data_dir)
    idx = feat.fit_category_index(ex)
    return idx.one_hot(ex).select("line_id", "label", "features")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature centred and scaled by its sample deviation over all examples."""
    ex = _examples(spark, data_dir)
    return feat.standardize(ex).select("line_id", "label", "features")


def clamp_negative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative feature values set to 0.0, as multinomial naive Bayes requires."""
    ex = load_examples(spark, data_dir)
    return feat.clamp_negative_features(ex).select("line_id", "label", "features")


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature position: mean, sample variance, min, max, non-zero count, count."""
    ex = load_examples(spark, data_dir)
    return feat.vector_stats(ex).select("dim", "mean", "variance", "min", "max", "nnz", "count")


def _category_scaled(ex: DataFrame) -> DataFrame:
    idx = feat.fit_category_index(ex)
    return feat.standardize(idx.one_hot(ex))


def category_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot category plus numeric features, standardized together."""
    ex = _examples(spark, data_dir)
    return _category_scaled(ex).select("line_id", "label", "features")


# --- gradient-descent models -------------------------------------------------

def _scaled(ex: DataFrame) -> DataFrame:
    return feat.standardize(ex).persist(StorageLevel.MEMORY_AND_DISK)


def fit_logistic_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of logistic regression fitted by ten full-batch steps on standardized features."""
    ex = _examples(spark, data_dir)
    scaled = _scaled(ex)
    model = linear.fit_logistic(scaled, iterations=GD_ITERATIONS)
    _release(scaled, ex)
    return model.weight_table(spark)


def fit_svm_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of a linear SVM fitted by ten full-batch hinge steps with L2 strength 0.01."""
    ex = _examples(spark, data_dir)
    scaled = _scaled(ex)
    model = linear.fit_svm(scaled, iterations=GD_ITERATIONS, reg=SVM_REG)
    _release(scaled, ex)
    return model.weight_table(spark)


def _logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = _scaled(_examples(spark, data_dir))
    model = linear.fit_logistic(scaled, iterations=GD_ITERATIONS)
    return model.predict(scaled).select("line_id", "label", "score", "prediction") \
        .persist(StorageLevel.MEMORY_AND_DISK)


def predict_logistic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-set probability and 0/1 prediction of the gradient-descent logistic model."""
    return _logistic_scores(spark, data_dir)


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct, total and accuracy of the gradient-descent logistic model."""
    return metrics.accuracy(_logistic_scores(spark, data_dir))


def roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the logistic model's probability scores, tied scores grouped."""
    return metrics.roc_area(_logistic_scores(spark, data_dir), "score")


def pr_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall area of the logistic model's probability scores, from precision one."""
    return metrics.pr_area(_logistic_scores(spark, data_dir), "score")


def _hard_eval(scored: DataFrame) -> dict:
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return metrics.evaluation_row(scored)
    finally:
        scored.unpersist()


def _release(*frames: DataFrame) -> None:
    """Drop cached intermediates once a job's result no longer depends on them."""
    for df in frames:
        df.unpersist()


def logistic_feature_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on raw, standardized, and category-plus-standardized features.

    Training accuracy for each; curve areas on the 0/1 predictions for the two scaled
    variants (the raw variant reports accuracy only).  The three fits are independent
    and run concurrently.
    """
    ex = _examples(spark, data_dir)
    ex.count()

    def raw():
        model = linear.fit_logistic(ex, iterations=GD_ITERATIONS)
        return ("raw", metrics.accuracy(model.predict(ex)).first()["accuracy"], None, None)

    def variant(name, prepare):
        def run():
            data = prepare(ex).persist(StorageLevel.MEMORY_AND_DISK)
            model = linear.fit_logistic(data, iterations=GD_ITERATIONS)
            r = _hard_eval(model.predict(data))
            _release(data)
            return (name, r["accuracy"], r["area_pr"], r["area_roc"])
        return run

    rows = run_concurrently([raw, variant("scaled", _scaled), variant("scaled_with_category", _category_scaled)],
                            FIT_CONCURRENCY)
    _release(ex)
    return spark.createDataFrame(rows, "variant string, accuracy double, area_pr double, area_roc double")


def svm_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM on the raw features: training accuracy and curve areas of 0/1 predictions."""
    ex = _examples(spark, data_dir)
    model = linear.fit_svm(ex, iterations=GD_ITERATIONS, reg=SVM_REG)
    row = _hard_eval(model.predict(ex))
    _release(ex)
    return _one_row(spark, row, "accuracy double, area_pr double, area_roc double")


# --- naive Bayes and trees ----------------------------------------------------

def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) on clamped raw features: log priors and log probabilities."""
    ex = _examples(spark, data_dir)
    model = fit_bayes_model(feat.clamp_negative_features(ex))
    _release(ex)
    return model.table(spark)


def naive_bayes_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training accuracy and curve areas of naive Bayes predictions."""
    raw = _examples(spark, data_dir)
    ex = feat.clamp_negative_features(raw)
    model = fit_bayes_model(ex)
    row = _hard_eval(model.predict(ex))
    _release(raw)
    return _one_row(spark, row, "accuracy double, area_pr double, area_roc double")


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """An entropy tree of depth at most five on the raw page features.

    One row: the tree's depth and node count, its training accuracy and curve areas,
    and the importance of each feature.
    """
    ex = _examples(spark, data_dir)
    model = fit_tree_model(ex)
    r = _hard_eval(predict_tree(model, ex))
    _release(ex)
    importances = [float(x) for x in model.featureImportances.toArray()]
    return spark.createDataFrame(
        [(int(model.depth), int(model.numNodes), r["accuracy"], r["area_pr"], r["area_roc"], importances)],
        "depth int, num_nodes int, accuracy double, area_pr double, area_roc double, importances array<double>")


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-set PR and ROC areas of logistic, SVM, naive Bayes and tree 0/1 predictions.

    The four models are independent and are fitted and scored concurrently.
    """
    ex = _examples(spark, data_dir)
    clamped = feat.clamp_negative_features(ex).persist(StorageLevel.MEMORY_AND_DISK)
    clamped.count()
    fitters = {
        "logistic": lambda: linear.fit_logistic(ex, iterations=GD_ITERATIONS).predict(ex),
        "svm": lambda: linear.fit_svm(ex, iterations=GD_ITERATIONS, reg=SVM_REG).predict(ex),
        "naive_bayes": lambda: fit_bayes_model(clamped).predict(clamped),
        "decision_tree": lambda: predict_tree(fit_tree_model(ex), ex),
    }

    def task(name):
        def run():
            scored = fitters[name]().persist(StorageLevel.MEMORY_AND_DISK)
            pr, roc = metrics.curve_areas(scored, "prediction")
            scored.unpersist()
            return (name, pr, roc)
        return run

    rows = run_concurrently([task(name) for name in fitters], FIT_CONCURRENCY)
    _release(clamped, ex)
    return spark.createDataFrame(rows, "model string, area_pr double, area_roc double")


# --- held-out evaluation ------------------------------------------------------

N_FOLDS = 5


def in_folds(examples: DataFrame, k: int = N_FOLDS, rows_per_range: int | None = None) -> DataFrame:
    """Persisted examples with their ``fold`` 1..k: contiguous blocks in line order.

    A task orders about ``rows_per_range`` examples; those that carry texts need fewer.
    """
    n = examples.count()
    folded = global_position(examples, "line_id", rows_per_range=rows_per_range)
    folded = folded.withColumn("fold", contiguous_block(F.col("position"), n, k)) \
        .drop("position").persist(StorageLevel.MEMORY_AND_DISK)
    folded.count()
    return folded


def kfold_classifier_evaluation(spark: SparkSession, data_dir: str, k: int = N_FOLDS) -> DataFrame:
    """Five-fold held-out logistic regression, scaling fitted on the training folds only.

    Folds are contiguous blocks of the examples in line order.
    """
    ex = _examples(spark, data_dir)
    folded = in_folds(ex, k)

    def fold(f):
        def run():
            train = folded.where(F.col("fold") != f)
            test = folded.where(F.col("fold") == f)
            scaler = feat.fit_scaler(train)
            train_s = scaler.transform(train).persist(StorageLevel.MEMORY_AND_DISK)
            test_s = scaler.transform(test).persist(StorageLevel.MEMORY_AND_DISK)
            model = linear.fit_logistic(train_s, iterations=GD_ITERATIONS)
            n_train, n_test = train_s.count(), test_s.count()
            if n_test:
                r = _hard_eval(model.predict(test_s))
            else:
                r = {"accuracy": None, "area_pr": None, "area_roc": None}
            train_s.unpersist()
            test_s.unpersist()
            return (f, n_train, n_test, r["accuracy"], r["area_pr"], r["area_roc"])
        return run

    rows = run_concurrently([fold(f) for f in range(1, k + 1)], FIT_CONCURRENCY)
    _release(folded, ex)
    return spark.createDataFrame(
        rows, "fold int, n_train bigint, n_test bigint, accuracy double, area_pr double, area_roc double")


# --- reference SQL (DuckDB), over the stored page_lines table ---------------------

PAGE_EXAMPLES_CTE = r"""
page_split AS (
  SELECT line_id,
         list_transform(string_split(regexp_replace(line, chr(9) || '+$', ''), chr(9)),
                        lambda x: replace(x, '"', '')) AS f
  FROM page_lines
),
page_examples AS (
  SELECT line_id, CAST(f[2] AS BIGINT) AS page_id, f[4] AS category, CAST(f[27] AS DOUBLE) AS label,
         list_transform(f[5:26], lambda x: CASE WHEN x = '?' THEN 0.0 ELSE CAST(x AS DOUBLE) END) AS features
  FROM page_split
  WHERE len(f) = 27
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND f[27] IN ('0', '1')
    AND list_bool_and(list_transform(f[5:26], lambda x: x = '?'
          OR regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
)
"""

LABELED_PAGES_SQL = "WITH " + PAGE_EXAMPLES_CTE + """
SELECT line_id, page_id, category, label, CAST(features AS DOUBLE[]) AS features FROM page_examples
"""

CATEGORY_INDEX_SQL = "WITH " + PAGE_EXAMPLES_CTE + """
SELECT category,
       CAST(row_number() OVER (ORDER BY category ASC) - 1 AS INTEGER) AS category_idx,
       n_examples
FROM (SELECT category, COUNT(*) AS n_examples FROM page_examples GROUP BY category)
"""

CLAMPED_FEATURES_SQL = "WITH " + PAGE_EXAMPLES_CTE + """
SELECT line_id, label, CAST(list_transform(features, lambda x: greatest(x, 0.0)) AS DOUBLE[]) AS features
FROM page_examples
"""

FEATURE_SUMMARY_SQL = "WITH " + PAGE_EXAMPLES_CTE + """,
cells AS (
  SELECT CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS dim, CAST(unnest(features) AS DOUBLE) AS x
  FROM page_examples
)
SELECT dim, avg(x) AS mean, var_samp(x) AS variance, min(x) AS min, max(x) AS max,
       COUNT(*) FILTER (WHERE x <> 0) AS nnz, COUNT(*) AS count
FROM cells GROUP BY dim
"""

STANDARDIZED_FEATURES_SQL = "WITH " + PAGE_EXAMPLES_CTE + """,
cells AS (
  SELECT generate_subscripts(features, 1) AS pos, CAST(unnest(features) AS DOUBLE) AS x FROM page_examples
),
stats AS (
  SELECT list(avg_x ORDER BY pos) AS m, list(sd ORDER BY pos) AS s
  FROM (SELECT pos, avg(x) AS avg_x, coalesce(stddev_samp(x), 0.0) AS sd FROM cells GROUP BY pos)
)
SELECT line_id, label,
       CAST(list_transform(features, lambda x, i: CASE WHEN s[i] = 0 THEN 0.0 ELSE (x - m[i]) / s[i] END)
            AS DOUBLE[]) AS features
FROM page_examples, stats
"""

NAIVE_BAYES_SQL = "WITH " + PAGE_EXAMPLES_CTE + """,
clamped AS (SELECT label, list_transform(features, lambda x: greatest(x, 0.0)) AS x FROM page_examples),
cells AS (SELECT label, generate_subscripts(x, 1) - 1 AS dim, CAST(unnest(x) AS DOUBLE) AS v FROM clamped),
per_dim AS (SELECT label, dim, sum(v) AS s FROM cells GROUP BY label, dim),
per_label AS (SELECT label, COUNT(*) AS n_c FROM clamped GROUP BY label),
totals AS (SELECT COUNT(*) AS n, COUNT(DISTINCT label) AS c FROM clamped),
dims AS (SELECT max(len(x)) AS d FROM clamped),
sums AS (SELECT label, sum(s) AS s_c FROM per_dim GROUP BY label)
SELECT per_dim.label, CAST(per_dim.dim AS INTEGER) AS dim,
       ln((per_label.n_c + 1.0) / (totals.n + totals.c)) AS log_prior,
       ln((per_dim.s + 1.0) / (sums.s_c + dims.d)) AS log_prob
FROM per_dim JOIN per_label USING (label) JOIN sums USING (label), totals, dims
"""


# Reference SQL for the model jobs.  Every piece works on (grp, line_id, y, x) rows so
# the same text serves one fit (grp = 0) or one fit per fold (grp = fold).

def _sql_examples(name: str) -> str:
    return f"{name} AS (SELECT 0 AS grp, line_id, label AS y, features AS x FROM page_examples)"


def _sql_one_hot(name: str, src: str) -> str:
    return f"""{name}_cats AS (
  SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS idx,
         COUNT(*) OVER () AS n_cats
  FROM (SELECT DISTINCT category FROM page_examples)
),
{name} AS (
  SELECT s.grp, s.line_id, s.y,
         list_concat(list_transform(range(c.n_cats), lambda j: CASE WHEN j = c.idx THEN 1.0 ELSE 0.0 END),
                     s.x) AS x
  FROM {src} s JOIN page_examples e USING (line_id) JOIN {name}_cats c ON c.category = e.category
)"""


def _sql_scaled(name: str, src: str, fit_src: str | None = None) -> str:
    fit_src = fit_src or src
    return f"""{name}_cells AS (
  SELECT grp, generate_subscripts(x, 1) AS pos, CAST(unnest(x) AS DOUBLE) AS v FROM {fit_src}
),
{name}_stats AS (
  SELECT grp, list(mv ORDER BY pos) AS m, list(sd ORDER BY pos) AS s
  FROM (SELECT grp, pos, avg(v) AS mv, coalesce(stddev_samp(v), 0.0) AS sd FROM {name}_cells GROUP BY grp, pos)
  GROUP BY grp
),
{name} AS (
  SELECT r.grp, r.line_id, r.y,
         list_transform(r.x, lambda v, i: CASE WHEN st.s[i] = 0 THEN 0.0 ELSE (v - st.m[i]) / st.s[i] END) AS x
  FROM {src} r JOIN {name}_stats st USING (grp)
)"""


def _sql_gradient_descent(name: str, src: str, loss: str, reg: float, iterations: int = GD_ITERATIONS,
                          tol: float = 1e-3) -> str:
    """CTEs ending in ``{name}(grp, w)``: full-batch descent with the early stop of the fit."""
    if loss == linear.LOGISTIC:
        coef = "1.0 / (1.0 + exp(-list_dot_product(s.x, p.w))) - s.y"
    else:
        coef = "CASE WHEN (2 * s.y - 1) * list_dot_product(s.x, p.w) < 1 THEN -(2 * s.y - 1) ELSE 0.0 END"
    parts = [f"""{name}_n AS (SELECT grp, CAST(COUNT(*) AS DOUBLE) AS n, max(len(x)) AS d FROM {src} GROUP BY grp),
{name}_w0 AS (SELECT grp, list_transform(range(d), lambda j: CAST(0.0 AS DOUBLE)) AS w, false AS stopped
              FROM {name}_n)"""]
    for t in range(1, iterations + 1):
        prev = f"{name}_w{t - 1}"
        parts.append(f"""{name}_c{t} AS (SELECT s.grp, s.x, {coef} AS c FROM {src} s JOIN {prev} p USING (grp)),
{name}_g{t} AS (
  SELECT grp, list(total ORDER BY j) AS g
  FROM (SELECT grp, j, sum(c * xj) AS total
        FROM (SELECT grp, c, unnest(x) AS xj, generate_subscripts(x, 1) AS j FROM {name}_c{t})
        GROUP BY grp, j)
  GROUP BY grp
),
{name}_u{t} AS (
  SELECT p.grp, p.w AS old_w, p.stopped,
         list_transform(p.w, lambda wj, j: wj * (1 - {reg} / sqrt({t})) - g.g[j] / n.n / sqrt({t})) AS new_w
  FROM {prev} p JOIN {name}_g{t} g USING (grp) JOIN {name}_n n USING (grp)
),
{name}_w{t} AS (
  SELECT grp, CASE WHEN stopped THEN old_w ELSE new_w END AS w,
         stopped OR ({t} >= 2 AND list_distance(new_w, old_w)
                     < {tol} * greatest(sqrt(list_dot_product(new_w, new_w)), 1.0)) AS stopped
  FROM {name}_u{t}
)""")
    parts.append(f"{name} AS (SELECT grp, w FROM {name}_w{iterations})")
    return ",\n".join(parts)


def _sql_predict(name: str, src: str, weights: str, loss: str) -> str:
    if loss == linear.LOGISTIC:
        score = "1.0 / (1.0 + exp(-list_dot_product(s.x, w.w)))"
        cut = "0.5"
    else:
        score = "list_dot_product(s.x, w.w)"
        cut = "0.0"
    return f"""{name} AS (
  SELECT grp, line_id, y, score, CASE WHEN score > {cut} THEN 1.0 ELSE 0.0 END AS prediction
  FROM (SELECT s.grp, s.line_id, s.y, {score} AS score FROM {src} s JOIN {weights} w USING (grp))
)"""


def _sql_areas(name: str, src: str, score: str) -> str:
    """``{name}(grp, n_pos, n_neg, correct, area_pr, area_roc)`` from rows (grp, y, prediction, {score})."""
    return f"""{name}_pts AS (
  SELECT grp, {score} AS score, COUNT(*) FILTER (WHERE y = 1) AS pos, COUNT(*) FILTER (WHERE y <> 1) AS neg,
         COUNT(*) FILTER (WHERE prediction = y) AS correct
  FROM {src} GROUP BY grp, {score}
),
{name}_cum AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY grp) AS p_all, sum(neg) OVER (PARTITION BY grp) AS n_all
  FROM {name}_pts WINDOW w AS (PARTITION BY grp ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
),
{name} AS (
  SELECT grp, CAST(max(p_all) AS BIGINT) AS n_pos, CAST(max(n_all) AS BIGINT) AS n_neg,
         CAST(sum(correct) AS BIGINT) AS correct,
         CASE WHEN max(p_all) = 0 THEN NULL ELSE sum(
           pos / p_all * (tp / (tp + fp)
             + CASE WHEN tp - pos + fp - neg = 0 THEN 1.0 ELSE (tp - pos) / (tp - pos + fp - neg) END) / 2) END
           AS area_pr,
         CASE WHEN max(p_all) = 0 OR max(n_all) = 0 THEN NULL ELSE sum(
           neg / n_all * (tp + tp - pos) / (2 * p_all)) END AS area_roc
  FROM {name}_cum GROUP BY grp
)"""


def _with(*ctes: str) -> str:
    return "WITH " + PAGE_EXAMPLES_CTE.strip() + ",\n" + ",\n".join(ctes) + "\n"


ONE_HOT_FEATURES_SQL = _with(_sql_examples("ex"), _sql_one_hot("oh", "ex")) + """
SELECT line_id, y AS label, CAST(x AS DOUBLE[]) AS features FROM oh
"""

CATEGORY_SCALED_SQL = _with(_sql_examples("ex"), _sql_one_hot("oh", "ex"), _sql_scaled("sc", "oh")) + """
SELECT line_id, y AS label, CAST(x AS DOUBLE[]) AS features FROM sc
"""

_SCALED_LOGISTIC = (_sql_examples("ex"), _sql_scaled("sc", "ex"),
                    _sql_gradient_descent("gd", "sc", linear.LOGISTIC, 0.0),
                    _sql_predict("pred", "sc", "gd", linear.LOGISTIC))

FIT_LOGISTIC_GD_SQL = _with(*_SCALED_LOGISTIC[:3]) + """
SELECT CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS dim, unnest(w) AS weight FROM gd
"""

FIT_SVM_GD_SQL = _with(_sql_examples("ex"), _sql_scaled("sc", "ex"),
                       _sql_gradient_descent("gd", "sc", linear.HINGE, SVM_REG)) + """
SELECT CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS dim, unnest(w) AS weight FROM gd
"""

PREDICT_LOGISTIC_SQL = _with(*_SCALED_LOGISTIC) + """
SELECT line_id, y AS label, score, prediction FROM pred
"""

PREDICTION_ACCURACY_SQL = _with(*_SCALED_LOGISTIC) + """
SELECT COUNT(*) FILTER (WHERE prediction = y) AS correct, COUNT(*) AS total,
       COUNT(*) FILTER (WHERE prediction = y) / COUNT(*) AS accuracy
FROM pred
"""

ROC_AREA_SQL = _with(*_SCALED_LOGISTIC, _sql_areas("ar", "pred", "score")) + """
SELECT n_pos, n_neg, area_roc FROM ar
"""

PR_AREA_SQL = _with(*_SCALED_LOGISTIC, _sql_areas("ar", "pred", "score")) + """
SELECT n_pos, n_pos + n_neg AS n_rows, area_pr FROM ar
"""

SVM_EVALUATION_SQL = _with(_sql_examples("ex"), _sql_gradient_descent("gd", "ex", linear.HINGE, SVM_REG),
                           _sql_predict("pred", "ex", "gd", linear.HINGE),
                           _sql_areas("ar", "pred", "prediction")) + """
SELECT correct / (n_pos + n_neg) AS accuracy, area_pr, area_roc FROM ar
"""

NAIVE_BAYES_EVALUATION_SQL = "WITH " + NAIVE_BAYES_SQL.strip()[len("WITH "):].split("\nSELECT per_dim.label")[0] + """,
nb AS (
  SELECT per_dim.label, ln((per_label.n_c + 1.0) / (totals.n + totals.c)) AS log_prior,
         list(ln((per_dim.s + 1.0) / (sums.s_c + dims.d)) ORDER BY per_dim.dim) AS log_prob
  FROM per_dim JOIN per_label USING (label) JOIN sums USING (label), totals, dims
  GROUP BY per_dim.label, per_label.n_c, totals.n, totals.c
),
scored AS (
  SELECT e.line_id, e.label AS y, nb.label AS candidate,
         row_number() OVER (PARTITION BY e.line_id
                            ORDER BY nb.log_prior + list_dot_product(list_transform(e.features,
                                       lambda v: greatest(v, 0.0)), nb.log_prob) DESC, nb.label ASC) AS r
  FROM page_examples e, nb
),
pred AS (SELECT 0 AS grp, line_id, y, candidate AS prediction FROM scored WHERE r = 1),
""" + _sql_areas("ar", "pred", "prediction") + """
SELECT correct / (n_pos + n_neg) AS accuracy, area_pr, area_roc FROM ar
"""

LOGISTIC_FEATURE_STUDY_SQL = _with(
    _sql_examples("ex"),
    _sql_gradient_descent("gd_raw", "ex", linear.LOGISTIC, 0.0),
    _sql_predict("pred_raw", "ex", "gd_raw", linear.LOGISTIC),
    _sql_areas("ar_raw", "pred_raw", "prediction"),
    _sql_scaled("sc", "ex"),
    _sql_gradient_descent("gd_sc", "sc", linear.LOGISTIC, 0.0),
    _sql_predict("pred_sc", "sc", "gd_sc", linear.LOGISTIC),
    _sql_areas("ar_sc", "pred_sc", "prediction"),
    _sql_one_hot("oh", "ex"),
    _sql_scaled("ohs", "oh"),
    _sql_gradient_descent("gd_oh", "ohs", linear.LOGISTIC, 0.0),
    _sql_predict("pred_oh", "ohs", "gd_oh", linear.LOGISTIC),
    _sql_areas("ar_oh", "pred_oh", "prediction"),
) + """
SELECT 'raw' AS variant, correct / (n_pos + n_neg) AS accuracy, CAST(NULL AS DOUBLE) AS area_pr,
       CAST(NULL AS DOUBLE) AS area_roc FROM ar_raw
UNION ALL SELECT 'scaled', correct / (n_pos + n_neg), area_pr, area_roc FROM ar_sc
UNION ALL SELECT 'scaled_with_category', correct / (n_pos + n_neg), area_pr, area_roc FROM ar_oh
"""

KFOLD_CLASSIFIER_SQL = _with(
    f"""ex_pos AS (
  SELECT line_id, label, features, row_number() OVER (ORDER BY line_id) - 1 AS pos, COUNT(*) OVER () AS n
  FROM page_examples
),
ex_fold AS (
  SELECT line_id, label, features,
         CAST(CASE WHEN pos < (n % {N_FOLDS}) * (n // {N_FOLDS} + 1) THEN pos // (n // {N_FOLDS} + 1) + 1
                   ELSE (pos - (n % {N_FOLDS}) * (n // {N_FOLDS} + 1)) // (n // {N_FOLDS}) + (n % {N_FOLDS}) + 1
              END AS INTEGER) AS fold
  FROM ex_pos
),
train AS (SELECT f.f AS grp, line_id, label AS y, features AS x
          FROM ex_fold, range(1, {N_FOLDS} + 1) f(f) WHERE fold <> f.f),
test AS (SELECT fold AS grp, line_id, label AS y, features AS x FROM ex_fold)""",
    _sql_scaled("train_s", "train"),
    _sql_scaled("test_s", "test", fit_src="train"),
    _sql_gradient_descent("gd", "train_s", linear.LOGISTIC, 0.0),
    _sql_predict("pred", "test_s", "gd", linear.LOGISTIC),
    _sql_areas("ar", "pred", "prediction"),
) + """
SELECT CAST(ar.grp AS INTEGER) AS fold, tr.n_train, ar.n_pos + ar.n_neg AS n_test,
       ar.correct / (ar.n_pos + ar.n_neg) AS accuracy, ar.area_pr, ar.area_roc
FROM ar JOIN (SELECT grp, COUNT(*) AS n_train FROM train GROUP BY grp) tr USING (grp)
"""
