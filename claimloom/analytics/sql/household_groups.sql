-- The least member id spreads between members and subscribers until no label can be lowered.
-- uses: stg_coverage
WITH RECURSIVE links AS (
    SELECT DISTINCT member_id, subscriber_id, 'm' || member_id AS member, 's' || subscriber_id AS subscriber
    FROM stg_coverage
), arcs AS (
    SELECT unnest([member, subscriber]) AS source, unnest([subscriber, member]) AS target
    FROM links
    WHERE subscriber IS NOT NULL
), labels (node, label) USING KEY (node) AS (
    SELECT DISTINCT member, member_id FROM links
    UNION ALL
    SELECT target, min(lowered.label)
    FROM labels AS lowered
    JOIN arcs ON source = lowered.node
    LEFT JOIN recurring.labels AS known ON known.node = target
    WHERE known.label IS NULL OR lowered.label < known.label
    GROUP BY target
)
SELECT
    unnest(list(DISTINCT member_id)) AS member_id,
    label AS household_id,
    count(DISTINCT member_id) AS household_size,
    count(DISTINCT subscriber_id) AS subscribers
FROM links JOIN labels ON node = member
GROUP BY label
