"""DuckDB reference SQL for the exact queries in :mod:`termtally.queries.quality`."""

from termtally.queries import sql_parts as sql

_SCORES = sql.scores(sql.TRAIN, sql.LABELLED_TEST)

_ACCURACY = f"""
    count(label) AS n_test, count(*) FILTER (predicted = label) AS n_correct,
    {sql.ratio("count(*) FILTER (predicted = label)", "count(label)")} AS accuracy
"""

EVALUATION_REPORT = f"SELECT * FROM {sql.report(sql.PREDICTIONS)}"

_PER_CLASS = sql.metrics_by_run(f"(SELECT '' AS run_name, * FROM {sql.PREDICTIONS})")

EVALUATE_PREDICTION_TABLE = f"""
    WITH per_class AS MATERIALIZED (SELECT * FROM (SELECT '' AS run_name) LEFT JOIN {_PER_CLASS} USING (run_name)),
    summed AS (SELECT {", ".join(f"coalesce(sum({n}), 0)::BIGINT AS {n}" for n in ("tp", "fp", "fn"))} FROM per_class)
    SELECT scope, label, tp, fp, fn, "precision", recall, f1 FROM (
        SELECT 'class' AS scope, * FROM per_class WHERE label IS NOT NULL
        UNION ALL BY NAME SELECT 'macro' AS scope, * FROM {sql.macro_by_run("per_class")}, summed
        UNION ALL BY NAME SELECT 'micro' AS scope, * FROM {sql.micro_by_run("per_class")}, summed
    )
"""

ACCURACY_BY_SLICE = f"""
    SELECT dimension, slice, {_ACCURACY} FROM (
        SELECT t.label, predicted, unnest(['all', 'source', 'month', 'length']) AS dimension,
               unnest([
                   'all', source, strftime({sql.utc("written_at")}, '%Y-%m'),
                   if(len(tokens) = 0, '0',
                      ['1-9', '10-99', '100-999', '1000+'][least(length(len(tokens)::VARCHAR), 4)])
               ]) AS slice
        FROM {sql.LABELLED_TEST} t JOIN {sql.top_predictions(_SCORES)} USING (doc_id)
    ) GROUP BY dimension, slice
"""

CONFIDENCE_CALIBRATION = f"""
    WITH judged AS MATERIALIZED (
        SELECT round(posterior, 9) AS confidence, least(floor(10 * confidence), 9)::INT AS bin,
               (candidate = label)::INT AS hit
        FROM {sql.ranked(sql.with_posterior(_SCORES))} JOIN test_docs USING (doc_id) WHERE rank = 1
    )
    SELECT b.bin, count(*) FILTER (j.bin = b.bin) AS n_docs, avg(confidence) FILTER (j.bin = b.bin) AS mean_confidence,
           avg(hit) FILTER (j.bin = b.bin) AS accuracy, avg((j.bin >= b.bin)::INT) AS coverage,
           avg(hit) FILTER (j.bin >= b.bin) AS covered_accuracy
    FROM (SELECT DISTINCT bin FROM judged) b, judged j GROUP BY b.bin
"""

_MARGINS = f"""
    scored AS MATERIALIZED {_SCORES},
    margins AS MATERIALIZED (
        SELECT a.candidate AS label, a.doc_id, t.label = a.candidate AS positive,
               round(coalesce(a.log_score - max(b.log_score), 0), 6) AS margin
        FROM scored a JOIN test_docs t USING (doc_id)
        LEFT JOIN scored b ON b.doc_id = a.doc_id AND b.candidate != a.candidate
        GROUP BY a.candidate, a.doc_id, t.label, a.log_score
    )
"""

CLASS_RANKING_QUALITY = f"""
    WITH {_MARGINS},
    per_positive AS (
        SELECT label, p.doc_id, avg((sign(p.margin - o.margin) + 1) / 2) FILTER (NOT o.positive) AS beaten,
               avg(o.positive::INT) FILTER (o.margin >= p.margin) AS purity
        FROM margins p JOIN margins o USING (label) WHERE p.positive GROUP BY ALL
    )
    SELECT label, count(*) FILTER (positive) AS n_pos, count(*) FILTER (NOT positive) AS n_neg,
           coalesce(avg(beaten), {sql.NAN}) AS auc, coalesce(avg(purity), {sql.NAN}) AS average_precision
    FROM margins LEFT JOIN per_positive USING (label, doc_id) GROUP BY label
"""

TUNE_CLASS_THRESHOLDS = f"""
    WITH {_MARGINS},
    tried AS (
        SELECT label, margin AS threshold, count(*) FILTER (positive) OVER tagged AS tp,
               count(*) FILTER (NOT positive) OVER tagged AS fp,
               count(*) FILTER (positive) OVER (PARTITION BY label) - tp AS fn
        FROM margins WINDOW tagged AS (PARTITION BY label ORDER BY margin DESC)
    )
    SELECT *, 2 * tp / (2 * tp + fp + fn) AS f1 FROM tried WHERE tp + fn > 0
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY f1 DESC, threshold DESC) = 1
"""

CROSS_VALIDATE = f"""
    WITH folded AS (SELECT ((doc_id % 5 + 5) % 5)::INT AS m, * FROM {sql.TRAIN}),
    others AS (SELECT fold::INT AS m, label, tokens FROM range(5) folds(fold) JOIN folded ON folded.m != fold),
    outcomes AS (
        SELECT m AS run_name, label, predicted
        FROM train_docs JOIN {sql.top_predictions(sql.scores_by_model("others", "(FROM folded)"))} USING (doc_id)
    )
    SELECT run_name AS fold, sum(tp + fn)::BIGINT AS n_test, sum(tp)::BIGINT AS n_correct,
           sum(tp) / sum(tp + fn) AS accuracy, avg(f1) AS macro_f1
    FROM {sql.metrics_by_run("outcomes")} GROUP BY run_name
"""

LEAVE_ONE_OUT_PREDICTIONS = f"""
    WITH counts AS MATERIALIZED {sql.term_counts(sql.TRAIN)},
    own AS MATERIALIZED {sql.term_frequencies(sql.TRAIN)},
    removed AS (
        SELECT doc_id, label, coalesce(sum(tf), 0) AS own_tokens, count(*) FILTER (tf = n) AS own_terms, 1 AS own_docs
        FROM {sql.TRAIN} LEFT JOIN own USING (doc_id, label) LEFT JOIN counts USING (label, term) GROUP BY doc_id, label
    ),
    whole AS (
        SELECT label, n_docs, sum(n) AS n_tokens, count(*) AS vocab_size
        FROM counts JOIN {sql.doc_counts(sql.TRAIN)} USING (label) GROUP BY ALL
    ),
    remaining AS (
        SELECT doc_id, label, (n_docs - coalesce(own_docs, 0)) / (SELECT count(*) - 1 FROM removed) AS share,
               n_tokens + vocab_size - coalesce(own_tokens + own_terms, 0) AS denominator
        FROM (SELECT doc_id, whole.* FROM removed, whole) LEFT JOIN removed USING (doc_id, label) WHERE denominator > 0
    ),
    scored AS (
        SELECT 0 AS m, r.doc_id, r.label AS candidate,
               coalesce(fsum(tf * ln((coalesce(n, 0) - if(own.label = r.label, tf, 0) + 1) / denominator)), 0)
               + ln(share) AS log_score
        FROM remaining r LEFT JOIN own USING (doc_id) LEFT JOIN counts c ON c.label = r.label AND c.term = own.term
        GROUP BY r.doc_id, r.label, share
    )
    SELECT doc_id, label, predicted, log_score, predicted != label AS disagrees
    FROM train_docs JOIN {sql.top_predictions("scored")} USING (doc_id)
"""

MONTHLY_BACKTEST = f"""
    WITH dated AS (
        SELECT strftime({sql.utc("written_at")}, '%Y-%m') AS m, * FROM {sql.TRAIN} WHERE written_at IS NOT NULL
    ),
    earlier AS (
        SELECT months.m, label, tokens FROM (SELECT DISTINCT m FROM dated) months JOIN dated ON dated.m < months.m
    )
    SELECT m AS year_month, n_train, {_ACCURACY}
    FROM train_docs JOIN {sql.top_predictions(sql.scores_by_model("earlier", "(FROM dated)"))} USING (doc_id)
    JOIN (SELECT m, count(*) AS n_train FROM earlier GROUP BY m) USING (m) GROUP BY m, n_train
"""

_TRIALS = f"(SELECT m, t.* FROM settings, {sql.LABELLED_TEST} t)"


def _join_trial_predictions(scored: str) -> str:
    return f"settings LEFT JOIN {_TRIALS} USING (m) LEFT JOIN {sql.top_predictions(scored)} USING (m, doc_id)"


LEARNING_CURVE = f"""
    WITH settings AS (SELECT unnest([1, 2, 4, 8, 16]) AS m),
    shown AS (SELECT * FROM settings JOIN {sql.TRAIN} ON (doc_id % 16 + 16) % 16 < m)
    SELECT m AS sixteenths, (SELECT count(*) FROM shown WHERE shown.m = settings.m) AS n_train, {_ACCURACY}
    FROM {_join_trial_predictions(sql.scores_by_model("shown", _TRIALS))} GROUP BY m
"""

_DOC_COUNTS_BY_SETTING = f"(SELECT * FROM settings, {sql.doc_counts(sql.TRAIN)})"
_TERM_COUNTS_BY_SETTING = f"(SELECT * FROM settings, {sql.term_counts(sql.TRAIN)})"
_ADD_ALPHA = "(n + m.alpha) / (n_tokens + m.alpha * if(m.vocabulary = 'class', vocab_size, all_terms))"

TUNE_SMOOTHING = f"""
    WITH settings AS (
        SELECT {{'alpha': alpha::DOUBLE, 'vocabulary': vocabulary}} AS m
        FROM unnest([0.01, 0.1, 0.5, 1, 2]) a(alpha), unnest(['class', 'global']) v(vocabulary)
    )
    SELECT m.alpha AS alpha, m.vocabulary AS vocabulary, {_ACCURACY}
    FROM {_join_trial_predictions(sql.scores_from_counts(_DOC_COUNTS_BY_SETTING, _TERM_COUNTS_BY_SETTING, _TRIALS, _ADD_ALPHA))} GROUP BY m
"""

PRUNE_MODEL = f"""
    WITH settings AS (SELECT unnest([1, 2, 5, 10]) AS m),
    kept AS MATERIALIZED (SELECT * FROM {_TERM_COUNTS_BY_SETTING} WHERE n >= m)
    SELECT m AS min_count, (SELECT count(*) FROM kept WHERE kept.m = settings.m) AS model_rows, {_ACCURACY}
    FROM {_join_trial_predictions(sql.scores_from_counts(_DOC_COUNTS_BY_SETTING, "(FROM kept)", _TRIALS))} GROUP BY m
"""
