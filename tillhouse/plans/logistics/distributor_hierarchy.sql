WITH RECURSIVE nodes AS {{ latest_distributors }}, tree AS (
    SELECT distributor_id, NULL::VARCHAR AS parent_distributor_id, distributor_id AS root_distributor_id,
           0 AS hierarchy_depth, distributor_name AS hierarchy_path
    FROM nodes
    WHERE coalesce(parent_distributor_id, '') = ''
    UNION ALL
    SELECT n.distributor_id, n.parent_distributor_id, t.root_distributor_id, t.hierarchy_depth + 1,
           t.hierarchy_path || ' > ' || n.distributor_name
    FROM nodes n
    JOIN tree t ON t.distributor_id = nullif(n.parent_distributor_id, '')
)
SELECT * FROM tree
