WITH RECURSIVE uses AS (
    SELECT DISTINCT account_id, agent_id FROM raw_agent_events WHERE account_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.account_id AS one, b.account_id AS other
    FROM uses a JOIN uses b USING (agent_id)
), reached(account_id, other) AS (
    SELECT account_id, account_id FROM uses
    UNION
    SELECT account_id, links.other FROM reached JOIN links ON links.one = reached.other
), members AS (
    SELECT account_id, min(other) AS group_id, count(*) AS group_accounts FROM reached GROUP BY ALL
)
SELECT members.*, group_agents
FROM members
JOIN (SELECT group_id, count(DISTINCT agent_id) AS group_agents
      FROM members JOIN uses USING (account_id) GROUP BY ALL) USING (group_id)
