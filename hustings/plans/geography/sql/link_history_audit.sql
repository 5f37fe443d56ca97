WITH checked AS (
    SELECT *, coalesce(end_date, if(is_active = 1, DATE 'infinity', NULL)) AS covers_until
    FROM links
    WHERE relationship_type_id = 16
),
problems AS (
    SELECT id, 'ends_before_start' AS problem FROM checked WHERE end_date < start_date
    UNION
    SELECT id, 'active_but_ended' FROM checked WHERE is_active = 1 AND end_date < DATE '2024-02-01'
    UNION
    SELECT id, 'closed_without_end' FROM checked WHERE is_active = 0 AND end_date IS NULL
    UNION
    SELECT id, 'bad_flag' FROM checked WHERE is_active IS NULL OR is_active NOT IN (0, 1)
    UNION
    SELECT link.id, 'doubled'
    FROM checked AS link JOIN checked AS other USING (contact_id_a, contact_id_b, is_active)
    WHERE is_active = 1 AND other.id < link.id
    UNION
    SELECT link.id, 'overlap'
    FROM checked AS link JOIN checked AS other USING (contact_id_a)
    WHERE link.contact_id_b <> other.contact_id_b
        AND link.start_date < link.covers_until AND link.start_date < other.covers_until
        AND other.start_date < link.covers_until AND other.start_date < other.covers_until
)
SELECT id, problem, contact_id_a FROM problems JOIN checked USING (id)
