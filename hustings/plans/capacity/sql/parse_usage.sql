WITH lines AS (
    SELECT
        host,
        reported_at,
        generate_subscripts(string_split(report, chr(10)), 1) AS line_no,
        unnest(string_split(report, chr(10))) AS line
    FROM disk_reports
),
parsed AS (
    SELECT
        *,
        regexp_extract(
            regexp_replace(line, '\r\z', ''),
            '\A *([^ ]+) +([^ ]+) +([^ ]+) +([^ ]+) +(?:([0-9]{1,3})%|-) +([^ ].*?) *\z',
            ['filesystem', 'size', 'used', 'free', 'pct', 'mount']
        ) AS field
    FROM lines
)
SELECT
    host,
    reported_at,
    line_no::INTEGER AS line_no,
    field.filesystem AS filesystem,
    field.size AS size,
    field.used AS used,
    field.free AS free,
    try_cast(field.pct AS INTEGER) AS used_pct,
    field.mount AS mount
FROM parsed
WHERE field.mount <> ''
