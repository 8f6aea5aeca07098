-- Safe first elements and sizes of the nested arrays of each distinct live transaction record.
SELECT
    t.id AS transaction_id,
    t.items[1].subscriptionDetails.servicePeriod.startDate AS first_item_start,
    t.amountDetails.amountWithTax.components[1].description AS first_component,
    t.stateTransitions[1].occurred AS first_transition_at,
    CAST(len(t.items) AS INTEGER) AS item_count,
    CAST(len(t.amountDetails.amountWithTax.components) AS INTEGER) AS component_count,
    CAST(len(t.stateTransitions) AS INTEGER) AS transition_count
FROM (SELECT DISTINCT record.transaction AS t FROM payment_transactions WHERE record IS NOT NULL)
