SELECT member_status, party_id, count(*) AS documents FROM $current_members GROUP BY ALL
