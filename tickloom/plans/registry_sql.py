"""DuckDB reference query for the JSON round trip. The merge jobs are tested against a replay of the changes."""

REGISTRY_JSON_ROUND_TRIP = """
    SELECT 'member' AS entity, member_id AS record_id, seq, name, email AS detail, tags AS entries,
        NULL::BOOLEAN AS enabled
    FROM members
    UNION ALL SELECT 'signal', signal_id, seq, name, symbol, NULL, enabled FROM signals
    UNION ALL SELECT 'group', group_id, seq, name, color, member_ids, NULL FROM member_groups"""
