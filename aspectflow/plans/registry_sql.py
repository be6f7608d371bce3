"""DuckDB equivalents of the ``registry`` queries that can be expressed in SQL.

The deployment gate queries support linear models only.
"""

from aspectflow.plans import sql_fragments as sql

_MODEL_METRICS_CTES = f"""
champion AS ({sql.PRODUCTION_VERSION}),
measured AS (
    SELECT model_path, avg(accuracy ORDER BY aspect) AS accuracy, avg(f1_score ORDER BY aspect) AS f1
    FROM ({sql.aspect_scores(sql.labelled_test_pairs("SELECT model_path FROM model_versions"), "model_path")})
    GROUP BY model_path),
contests AS (
    SELECT version, model_path IN ({sql.LOADABLE_MODEL_PATHS}) AS loads, (SELECT version FROM champion) AS production_version,
           accuracy AS candidate_accuracy, f1 AS candidate_f1,
           (SELECT accuracy FROM measured JOIN champion USING (model_path)) AS production_accuracy,
           (SELECT f1 FROM measured JOIN champion USING (model_path)) AS production_f1
    FROM model_versions LEFT JOIN measured USING (model_path))
"""


def _extract_run_metric(name: str, data_type: str) -> str:
    json_types = (
        ("UBIGINT", "BIGINT", "DOUBLE")
        if data_type == "DOUBLE"
        else ("UBIGINT", "BIGINT")
    )
    value_expr = f"try_cast(json_extract_string(figures, '$.{name}') AS {data_type})"
    return f"CASE WHEN json_type(figures, '$.{name}') IN {json_types} THEN {value_expr} END AS {name}"


RESOLVE_REGISTRY_MODELS = f"""
SELECT role, version, model_path, created_at, model_path IN ({sql.LOADABLE_MODEL_PATHS}) AS loads
FROM (SELECT 'candidate' AS role, * FROM ({sql.LATEST_VERSION}) UNION ALL SELECT 'production', * FROM ({sql.PRODUCTION_VERSION}))
"""

REGISTRY_HISTORY = f"""
WITH runs AS (
    SELECT *, (row_number() OVER (ORDER BY created_at NULLS FIRST, version))::INT AS run_no,
           try_cast(regexp_extract(notes, '(?s)^Training metrics: (.*)', 1) AS JSON) AS figures
    FROM model_versions)
SELECT version, run_no, {_extract_run_metric("training_samples", "BIGINT")}, {_extract_run_metric("validation_samples", "BIGINT")},
       {_extract_run_metric("epochs", "INT")}, {_extract_run_metric("final_loss", "DOUBLE")}, avg_accuracy,
       avg_accuracy - (SELECT arg_max(avg_accuracy, run_no) FROM runs WHERE run_no < this.run_no) AS accuracy_change,
       avg_accuracy IS NOT NULL
           AND NOT EXISTS (FROM runs WHERE run_no < this.run_no AND avg_accuracy >= this.avg_accuracy) AS is_record
FROM runs this
"""

DEPLOYMENT_DECISIONS = f"""
WITH {_MODEL_METRICS_CTES}
SELECT version, use_champion, auto_deploy,
       CASE WHEN use_champion THEN candidate_accuracy - production_accuracy END AS accuracy_gain,
       CASE WHEN use_champion THEN candidate_f1 - production_f1 END AS f1_gain,
       coalesce(accuracy_gain > 0 AND f1_gain > 0, false) AS is_better,
       CASE WHEN use_champion AND production_version IS NOT NULL
            THEN if(is_better, if(auto_deploy, 'deploy', 'recommend'), 'keep')
            ELSE if(loads, if(auto_deploy, 'deploy', 'evaluate_only'), 'error') END AS action
FROM (SELECT *, unnest([true, true, false, false]) AS use_champion, unnest([true, false, true, false]) AS auto_deploy
      FROM contests)
"""

EVALUATE_AND_DEPLOY = f"""
WITH {_MODEL_METRICS_CTES}
SELECT version AS candidate_version, production_version, candidate_accuracy, candidate_f1, production_accuracy,
       production_f1,
       coalesce(candidate_accuracy > production_accuracy AND candidate_f1 > production_f1, false) AS is_better,
       if(is_better OR (loads AND production_version IS NULL), 'deploy', 'keep') AS action,
       if(action = 'deploy', [version],
          (SELECT coalesce(list(version ORDER BY version), []) FROM model_versions WHERE is_production))
           AS flagged_versions
FROM contests WHERE version = (SELECT version FROM ({sql.LATEST_VERSION}))
"""
