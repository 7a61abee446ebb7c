-- Each customer's distinct tags, sorted, and the number of tagged rows.
SELECT customer_id, list_sort(list_distinct(list(tag_level4_id))) AS tags,
       array_to_string(list_sort(list_distinct(list(tag_level4_id))), ',') AS tag_text,
       count(*) AS n_actions
FROM tag_actions WHERE tag_level4_id IS NOT NULL GROUP BY customer_id
