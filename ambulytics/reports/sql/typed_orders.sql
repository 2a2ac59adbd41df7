-- Every order, with the type under which it is counted; null without a description.
SELECT *, CASE WHEN order_description IS NOT NULL THEN lower(rtrim(order_type, ' ')) END AS kind
FROM order_activations
