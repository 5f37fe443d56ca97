SELECT
    *,
    active_members / nullif(sum(active_members) OVER (PARTITION BY house), 0) AS seat_share
FROM (
    SELECT
        house,
        party_id,
        min(party_name) AS party_name,
        count(*) FILTER (member_status = 'active') AS active_members,
        count(*) FILTER (member_status = 'former') AS former_members
    FROM $current_members
    GROUP BY ALL
)
