-- Expected target documents, derived from the source tables alone.
-- One row per active parent row (repeats kept); a parent without active children
-- gets an empty list and the total '0'.  Money is rendered as text.
-- {parents} and {children} are the source tables; names after a dollar sign come from the mapping.
WITH active_parents AS (
    SELECT
        $parent_key,
        $own_fields
    FROM {parents}
    WHERE $delete_flag = FALSE
),
-- Lists are built for every parent key with active children; the final join
-- from active parents keeps only theirs, so no separate semi join is needed.
priced_children AS (
    SELECT *, try_multiply(CAST($quantity AS DECIMAL(10, 0)), $price) AS _line_total
    FROM {children}
    WHERE $delete_flag = FALSE
),
lists AS (
    SELECT
        $child_parent_key AS _parent,
        transform(
            sort_array(collect_list(named_struct(
                'order_missing', $child_order IS NULL,
                'order', $child_order,
                'key_missing', $child_key IS NULL,
                'key', $child_key,
                'child', $child
            ))),
            entry -> entry.child
        ) AS _children,
        try_sum(CAST(_line_total AS DECIMAL(38, 2))) AS _total
    FROM priced_children
    GROUP BY $child_parent_key
)
SELECT
    p.$parent_key,
    $own_names,
    coalesce(l._children, array()) AS $children_name,
    coalesce(CAST(l._total AS STRING), '0') AS $total_name
FROM active_parents AS p
LEFT JOIN lists AS l ON p.$parent_key = l._parent
