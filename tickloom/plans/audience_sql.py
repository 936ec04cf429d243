"""DuckDB reference queries for the subscriber page jobs."""

_MEMBERSHIPS_CTE = """
    memberships AS (
        SELECT group_id, seq AS group_seq, name AS group_name, unnest(member_ids) AS member_id
        FROM member_groups)"""

MEMBER_SEARCH = """
    SELECT search_text, member_id, name, email
    FROM (SELECT *, unnest(['BEL', 'desk.test', '_', '%', 'ø', '']) AS search_text FROM members)
    WHERE contains(lower(name), lower(search_text)) OR contains(lower(email), lower(search_text))"""

MEMBER_CARDS = f"""
    WITH {_MEMBERSHIPS_CTE}
    SELECT DISTINCT ON (member_id) member_id, name,
        coalesce(nullif(upper(regexp_replace(name, ' +|([^ ])[^ ]*', '\\1', 'g'))[:2], ''), '?') AS initials,
        group_id, group_name
    FROM members LEFT JOIN memberships USING (member_id) ORDER BY group_seq"""

UNASSIGNED_MEMBERS = f"""
    WITH {_MEMBERSHIPS_CTE} SELECT member_id, name, email FROM members ANTI JOIN memberships USING (member_id)"""

GROUP_ROSTER = f"""
    WITH {_MEMBERSHIPS_CTE},
    rosters AS (
        SELECT group_id, list(email ORDER BY seq, member_id) AS emails
        FROM (SELECT DISTINCT * FROM memberships) JOIN members USING (member_id) GROUP BY group_id)
    SELECT group_id, name, coalesce(len(emails), 0) AS member_count, coalesce(emails, []) AS emails,
        len(signal_ids) AS signal_count
    FROM member_groups LEFT JOIN rosters USING (group_id)"""

GROUP_SIGNAL_MATRIX = """
    WITH cells AS (
        SELECT group_id, signal_ids, unnest((SELECT list(signals) FROM signals)) AS signal FROM member_groups)
    SELECT group_id, signal.signal_id, signal.symbol,
        list_contains(signal_ids, signal.signal_id) IS TRUE AS subscribed,
        signal.enabled IS NOT TRUE AS paused
    FROM cells"""

REGISTRY_COUNTS = """
    SELECT (SELECT count(*) FROM signals WHERE enabled) AS active_signals,
        (SELECT count(*) FROM signals WHERE enabled IS NOT TRUE) AS paused_signals,
        count(*) AS group_count, (SELECT count(*) FROM members) AS member_count,
        coalesce(sum(len(signal_ids)), 0)::BIGINT AS subscriptions,
        count(*) FILTER (signal_ids = []) AS groups_without_signals
    FROM member_groups"""

GROUP_REFERENCE_AUDIT = f"""
    WITH {_MEMBERSHIPS_CTE},
    listed_members AS (
        SELECT group_id, member_id AS ref_id, count(*) AS occurrences FROM memberships GROUP BY ALL),
    listed_signals AS (
        SELECT *, count(*) AS occurrences
        FROM (SELECT group_id, unnest(signal_ids) AS ref_id FROM member_groups) GROUP BY ALL),
    problems AS (
        SELECT 'unknown_member' AS problem, * FROM listed_members ANTI JOIN members ON ref_id = member_id
        UNION ALL SELECT 'unknown_signal', * FROM listed_signals ANTI JOIN signals ON ref_id = signal_id
        UNION ALL SELECT 'repeated_member', * FROM listed_members WHERE occurrences > 1
        UNION ALL SELECT 'repeated_signal', * FROM listed_signals WHERE occurrences > 1
        UNION ALL SELECT 'shared_member', * FROM listed_members
            QUALIFY count(*) OVER (PARTITION BY ref_id) > 1)
    SELECT group_id, problem, ref_id, occurrences FROM problems WHERE ref_id IS NOT NULL"""
