-- The customers' complete price rules, with the rank of their scope.
SELECT *, list_position(['item', 'group', 'supplier', 'default'], rule_scope) AS scope_rank
FROM (SELECT address_id AS customer_id, unnest(price_rules, max_depth := 2)
      FROM address WHERE address_type = 'C')
WHERE rule_value IS NOT NULL AND price_method IN ('fixed', 'list', 'cost')
