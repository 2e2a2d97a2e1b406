WITH RECURSIVE rules AS (
    SELECT model_id, 0 AS node_no, []::VARCHAR[] AS conditions FROM latest_models
    UNION ALL
    SELECT model_id, unnest([left_no, right_no]),
           list_append(conditions, printf('%s %s %.1f', feature, unnest(['<=', '>']), threshold))
    FROM rules JOIN tree_nodes USING (model_id, node_no)
    WHERE left_no != -1
)
SELECT model_id, node_no, len(conditions)::INT AS depth, left_no = -1 AS is_leaf,
       coalesce(array_to_string(conditions, ' and '), '') AS rule, r.n_rows, r.n_retained,
       2 * r.n_retained * (r.n_rows - r.n_retained) / nullif(r.n_rows ** 2, 0) AS gini,
       (t.n_retained > t.n_churned)::INT AS node_class
FROM rules JOIN tree_nodes t USING (model_id, node_no) JOIN node_rows r USING (model_id, node_no)
