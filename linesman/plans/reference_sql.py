"""Reference SQL (DuckDB dialect) stating what the cleaning and reporting jobs return.

Each constant is a self-contained query over the raw tables registered as
views under their own names (teams, players, matches, player_stats,
player_transfers, quality_errors).  The test suite runs them in DuckDB and
compares the results with the Spark jobs; they share no code with the jobs.
The run clock is pinned to 2025-01-15 12:00:00.
"""

from __future__ import annotations

# The cleaning steps as common table expressions: keep-first dedup, row
# rules, then snapshot-mode foreign keys.
CLEANED_TABLES = """
WITH
teams_d AS (SELECT * FROM teams
            QUALIFY row_number() OVER (PARTITION BY TeamID ORDER BY _row) = 1),
players_d AS (SELECT * FROM players
              QUALIFY row_number() OVER (PARTITION BY PlayerID ORDER BY _row) = 1),
matches_d AS (SELECT * FROM matches
              QUALIFY row_number() OVER (PARTITION BY MatchID ORDER BY _row) = 1),
transfers_d AS (SELECT * FROM player_transfers
                QUALIFY row_number() OVER (PARTITION BY TransferID ORDER BY _row) = 1),
matches_s AS (SELECT * FROM matches_d WHERE NOT coalesce(HomeTeamID = AwayTeamID, false)),
transfers_s AS (SELECT * FROM transfers_d WHERE NOT coalesce(FromTeamID = ToTeamID, false)),
team_keys AS (SELECT TeamID FROM teams_d WHERE TeamID IS NOT NULL),
players_p AS (SELECT * REPLACE (CAST(nullif(ContractUntil, '') AS TIMESTAMP) AS ContractUntil)
              FROM players_d),
clean_players AS (SELECT * FROM players_p WHERE TeamID IN (SELECT TeamID FROM team_keys)),
clean_matches AS (SELECT * FROM matches_s
                  WHERE HomeTeamID IN (SELECT TeamID FROM team_keys)
                    AND AwayTeamID IN (SELECT TeamID FROM team_keys)),
stats_c AS (SELECT PlayerID, MatchID, Goals, Assists, YellowCards,
                   CASE WHEN RedCards > 1 THEN 1 ELSE RedCards END AS RedCards,
                   MinutesPlayed, RecordedAt, coalesce(RedCards > 1, false) AS capped
            FROM player_stats),
clean_stats AS (SELECT * EXCLUDE (capped) FROM stats_c
                WHERE PlayerID IN (SELECT PlayerID FROM players_d)
                  AND MatchID IN (SELECT MatchID FROM matches_s)),
clean_transfers AS (SELECT * FROM transfers_s
                    WHERE PlayerID IN (SELECT PlayerID FROM players_d)
                      AND FromTeamID IN (SELECT TeamID FROM team_keys)
                      AND ToTeamID IN (SELECT TeamID FROM team_keys)),
cascade_stats AS (SELECT * FROM clean_stats
                  WHERE PlayerID IN (SELECT PlayerID FROM clean_players)
                    AND MatchID IN (SELECT MatchID FROM clean_matches)),
cascade_transfers AS (SELECT * FROM clean_transfers
                      WHERE PlayerID IN (SELECT PlayerID FROM clean_players))
"""

CLEAN_TEAMS = CLEANED_TABLES + "SELECT * FROM teams_d"
CLEAN_PLAYERS = CLEANED_TABLES + "SELECT * FROM clean_players"
CLEAN_MATCHES = CLEANED_TABLES + "SELECT * FROM clean_matches"
CLEAN_PLAYER_STATS = CLEANED_TABLES + "SELECT * FROM clean_stats"
CLEAN_TRANSFERS = CLEANED_TABLES + "SELECT * FROM clean_transfers"
DEDUP_PLAYERS = CLEANED_TABLES + "SELECT * FROM players_d"
DEDUP_MATCHES = CLEANED_TABLES + "SELECT * FROM matches_d"
DEDUP_TRANSFERS = CLEANED_TABLES + "SELECT * FROM transfers_d"
DROP_SELF_MATCHES = CLEANED_TABLES + "SELECT * FROM matches_s"
DROP_SELF_TRANSFERS = CLEANED_TABLES + "SELECT * FROM transfers_s"
CAP_RED_CARDS = CLEANED_TABLES + "SELECT * FROM stats_c"

EXPIRED_CONTRACTS = CLEANED_TABLES + """
SELECT PlayerID, ContractUntil, _row FROM players_p
WHERE ContractUntil < TIMESTAMP '2025-01-15 12:00:00'"""

REQUIRED_TEAM_FIELDS = CLEANED_TABLES + """
SELECT _row, TeamID, TeamName IS NULL AS missing_name, Country IS NULL AS missing_country
FROM teams_d WHERE TeamName IS NULL OR Country IS NULL"""

AGE_YEAR_DIFFERENCE = CLEANED_TABLES + """
SELECT PlayerID, DateOfBirth, CAST(2025 - year(DateOfBirth) AS INTEGER) AS year_diff,
       CASE WHEN 2025 - year(DateOfBirth) BETWEEN 25 AND 30 THEN 1 ELSE 0 END AS in_25_30
FROM players_d"""

KEY_DOMAINS = CLEANED_TABLES + """
SELECT 'team' AS domain, TeamID AS id FROM team_keys
UNION ALL SELECT 'player', PlayerID FROM players_d
UNION ALL SELECT 'match', MatchID FROM matches_s"""

FK_FILTER_PLAYERS = CLEANED_TABLES + """
SELECT PlayerID, TeamID, _row, TeamID IS NULL AS team_null FROM players_d
WHERE TeamID IS NULL OR TeamID NOT IN (SELECT TeamID FROM team_keys)"""

FK_FILTER_MATCHES = CLEANED_TABLES + """
SELECT * FROM (
  SELECT MatchID, HomeTeamID, AwayTeamID,
         HomeTeamID IS NULL OR HomeTeamID NOT IN (SELECT TeamID FROM team_keys) AS home_missing,
         AwayTeamID IS NULL OR AwayTeamID NOT IN (SELECT TeamID FROM team_keys) AS away_missing
  FROM matches_s) WHERE home_missing OR away_missing"""

FK_FILTER_PLAYER_STATS = CLEANED_TABLES + """
SELECT * FROM (
  SELECT * EXCLUDE (capped),
         PlayerID IS NULL OR PlayerID NOT IN (SELECT PlayerID FROM players_d) AS player_missing,
         MatchID IS NULL OR MatchID NOT IN (SELECT MatchID FROM matches_s) AS match_missing
  FROM stats_c) WHERE player_missing OR match_missing"""

FK_FILTER_TRANSFERS = CLEANED_TABLES + """
SELECT * FROM (
  SELECT TransferID, PlayerID, FromTeamID, ToTeamID,
         PlayerID IS NULL OR PlayerID NOT IN (SELECT PlayerID FROM players_d) AS player_missing,
         FromTeamID IS NULL OR FromTeamID NOT IN (SELECT TeamID FROM team_keys) AS from_missing,
         ToTeamID IS NULL OR ToTeamID NOT IN (SELECT TeamID FROM team_keys) AS to_missing
  FROM transfers_s) WHERE player_missing OR from_missing OR to_missing"""

# Per-table counts behind stage, issue and scorecard reports.
_COUNTS = CLEANED_TABLES + """,
counts AS (
  SELECT 'Teams' AS table_name, (SELECT count(*) FROM teams) AS rows_in,
         (SELECT count(*) FROM teams_d) AS after_dedup, (SELECT count(*) FROM teams_d) AS after_self,
         (SELECT count(*) FROM teams_d) AS after_fk, (SELECT count(*) FROM teams_d) AS after_cascade,
         (SELECT count(*) FROM teams_d WHERE TeamName IS NULL OR Country IS NULL) AS flagged
  UNION ALL
  SELECT 'Players', (SELECT count(*) FROM players), (SELECT count(*) FROM players_d),
         (SELECT count(*) FROM players_d), (SELECT count(*) FROM clean_players),
         (SELECT count(*) FROM clean_players),
         (SELECT count(*) FROM players_p WHERE ContractUntil < TIMESTAMP '2025-01-15 12:00:00')
  UNION ALL
  SELECT 'Matches', (SELECT count(*) FROM matches), (SELECT count(*) FROM matches_d),
         (SELECT count(*) FROM matches_s), (SELECT count(*) FROM clean_matches),
         (SELECT count(*) FROM clean_matches), 0
  UNION ALL
  SELECT 'PlayerStats', (SELECT count(*) FROM player_stats), (SELECT count(*) FROM player_stats),
         (SELECT count(*) FROM player_stats), (SELECT count(*) FROM clean_stats),
         (SELECT count(*) FROM cascade_stats), (SELECT count(*) FROM stats_c WHERE capped)
  UNION ALL
  SELECT 'PlayerTransfers', (SELECT count(*) FROM player_transfers),
         (SELECT count(*) FROM transfers_d), (SELECT count(*) FROM transfers_s),
         (SELECT count(*) FROM clean_transfers), (SELECT count(*) FROM cascade_transfers), 0)
"""

STAGE_COUNTS = _COUNTS + """
SELECT table_name, rows_in AS extracted, after_self AS cleaned, after_fk FROM counts"""

FK_CASCADE_COUNTS = _COUNTS + """
SELECT table_name, after_fk AS snapshot_rows, after_cascade AS cascade_rows,
       after_fk - after_cascade AS removed_by_cascade FROM counts"""

FK_REJECTION_COUNTS = _COUNTS + """,
r AS (SELECT table_name, after_self - after_fk AS snapshot_removed,
             after_self - after_cascade AS cascade_removed
      FROM counts WHERE table_name <> 'Teams')
SELECT * FROM r
UNION ALL SELECT 'ALL', sum(snapshot_removed)::BIGINT, sum(cascade_removed)::BIGINT FROM r"""

DATA_QUALITY_SCORECARD = _COUNTS + """
SELECT table_name, rows_in, rows_in - after_dedup AS duplicates_removed,
       after_dedup - after_self AS self_removed, after_self - after_fk AS fk_removed,
       flagged, after_fk AS rows_out, after_fk / rows_in AS kept_share
FROM counts"""

RULE_VIOLATION_COUNTS = _COUNTS + """
SELECT 'missing_name_or_country' AS rule, 'Teams' AS table_name, 'report' AS action,
       flagged AS violations FROM counts WHERE table_name = 'Teams'
UNION ALL SELECT 'expired_contract', 'Players', 'report', flagged
  FROM counts WHERE table_name = 'Players'
UNION ALL SELECT 'red_cards_over_one', 'PlayerStats', 'repair', flagged
  FROM counts WHERE table_name = 'PlayerStats'
UNION ALL SELECT 'same_team_match', 'Matches', 'drop', after_dedup - after_self
  FROM counts WHERE table_name = 'Matches'
UNION ALL SELECT 'same_team_transfer', 'PlayerTransfers', 'drop', after_dedup - after_self
  FROM counts WHERE table_name = 'PlayerTransfers'"""

QUALITY_ISSUES = _COUNTS + """,
c AS (SELECT * FROM counts),
n AS (
  SELECT 1 AS Seq, 'Teams' AS TableName, 'Missing Data' AS ErrorType,
         ' teams with missing name/country' AS tail,
         (SELECT flagged FROM c WHERE table_name = 'Teams') AS AffectedRows
  UNION ALL SELECT 2, 'Players', 'Expired Contracts', ' players with expired contracts',
         (SELECT flagged FROM c WHERE table_name = 'Players')
  UNION ALL SELECT 3, 'PlayerStats', 'Invalid Red Cards', ' records with >1 red card',
         (SELECT flagged FROM c WHERE table_name = 'PlayerStats')
  UNION ALL SELECT 4, 'Matches', 'Same Team Match', ' matches where team plays itself',
         (SELECT after_dedup - after_self FROM c WHERE table_name = 'Matches')
  UNION ALL SELECT 5, 'PlayerTransfers', 'Same Team Transfer', ' transfers to same team',
         (SELECT after_dedup - after_self FROM c WHERE table_name = 'PlayerTransfers')
  UNION ALL SELECT 6, 'PlayerStats', 'Invalid Foreign Key',
         ' records with invalid PlayerID/MatchID removed',
         (SELECT after_self - after_fk FROM c WHERE table_name = 'PlayerStats')
  UNION ALL SELECT 7, 'PlayerTransfers', 'Invalid Foreign Key',
         ' records with invalid PlayerID/TeamID removed',
         (SELECT after_self - after_fk FROM c WHERE table_name = 'PlayerTransfers')
  UNION ALL SELECT 8, 'Players', 'Invalid Foreign Key', ' records with invalid TeamID removed',
         (SELECT after_self - after_fk FROM c WHERE table_name = 'Players')
  UNION ALL SELECT 9, 'Matches', 'Invalid Foreign Key', ' records with invalid TeamID removed',
         (SELECT after_self - after_fk FROM c WHERE table_name = 'Matches'))
SELECT Seq, TableName, ErrorType, CAST(AffectedRows AS VARCHAR) || tail AS ErrorDescription,
       CAST(AffectedRows AS BIGINT) AS AffectedRows
FROM n WHERE AffectedRows > 0"""

# The run's issues as a named step, for queries built on top of them.
_ISSUES = QUALITY_ISSUES.replace(
    "\nSELECT Seq, TableName, ErrorType, CAST(AffectedRows AS VARCHAR) || tail",
    ",\nissues AS (SELECT Seq, TableName, ErrorType, CAST(AffectedRows AS VARCHAR) || tail", 1
) + ")\n"

ORPHAN_AUDIT = CLEANED_TABLES + """
SELECT 'Players' AS child_table, 'TeamID' AS fk_column, 'Teams' AS parent_table,
       (SELECT count(*) FROM clean_players WHERE TeamID IS NOT NULL
          AND TeamID NOT IN (SELECT TeamID FROM teams_d WHERE TeamID IS NOT NULL)) AS orphan_rows
UNION ALL SELECT 'Matches', 'HomeTeamID', 'Teams',
       (SELECT count(*) FROM clean_matches WHERE HomeTeamID IS NOT NULL
          AND HomeTeamID NOT IN (SELECT TeamID FROM teams_d WHERE TeamID IS NOT NULL))
UNION ALL SELECT 'Matches', 'AwayTeamID', 'Teams',
       (SELECT count(*) FROM clean_matches WHERE AwayTeamID IS NOT NULL
          AND AwayTeamID NOT IN (SELECT TeamID FROM teams_d WHERE TeamID IS NOT NULL))
UNION ALL SELECT 'PlayerStats', 'PlayerID', 'Players',
       (SELECT count(*) FROM clean_stats WHERE PlayerID IS NOT NULL
          AND PlayerID NOT IN (SELECT PlayerID FROM clean_players))
UNION ALL SELECT 'PlayerStats', 'MatchID', 'Matches',
       (SELECT count(*) FROM clean_stats WHERE MatchID IS NOT NULL
          AND MatchID NOT IN (SELECT MatchID FROM clean_matches))
UNION ALL SELECT 'PlayerTransfers', 'PlayerID', 'Players',
       (SELECT count(*) FROM clean_transfers WHERE PlayerID IS NOT NULL
          AND PlayerID NOT IN (SELECT PlayerID FROM clean_players))
UNION ALL SELECT 'PlayerTransfers', 'FromTeamID', 'Teams',
       (SELECT count(*) FROM clean_transfers WHERE FromTeamID IS NOT NULL
          AND FromTeamID NOT IN (SELECT TeamID FROM teams_d WHERE TeamID IS NOT NULL))
UNION ALL SELECT 'PlayerTransfers', 'ToTeamID', 'Teams',
       (SELECT count(*) FROM clean_transfers WHERE ToTeamID IS NOT NULL
          AND ToTeamID NOT IN (SELECT TeamID FROM teams_d WHERE TeamID IS NOT NULL))"""

# The per-player reporting view; {stats} and {transfers} pick the mode.
_PROFILE = CLEANED_TABLES + """,
st AS (SELECT PlayerID, sum(Goals) AS g, sum(Assists) AS a, sum(MinutesPlayed) AS m,
              count(MinutesPlayed) AS mn, max(Goals) AS mg, count(*) AS n
       FROM {stats} GROUP BY PlayerID),
arr AS (SELECT t.PlayerID,
               min(CASE WHEN lower(rtrim(d.Country)) = 'france' THEN t.TransferDate END) AS fr,
               min(CASE WHEN lower(rtrim(d.Country)) = 'germany' THEN t.TransferDate END) AS de
        FROM {transfers} t JOIN teams_d d ON d.TeamID = t.ToTeamID GROUP BY t.PlayerID),
prof AS (
  SELECT p.PlayerID, p.Name AS PlayerName, tm.TeamName AS CurrentTeam, tm.Country AS Country,
         p.TeamID, p.DateOfBirth,
         CAST(coalesce(st.g, 0) AS BIGINT) AS TotalGoals,
         CAST(coalesce(st.a, 0) AS BIGINT) AS TotalAssists,
         CAST(coalesce(st.m, 0) AS BIGINT) AS total_minutes,
         CAST(coalesce(st.n, 0) AS BIGINT) AS stat_rows,
         st.mg AS max_goals,
         coalesce(CAST((200 * st.m + st.mn) // (2 * st.mn) AS DOUBLE) / 100, 0.0)
           AS AverageMinutesPlayed,
         CASE WHEN coalesce(st.m, 0) > 300 THEN 1 ELSE 0 END AS PlayedOver300Min,
         CASE WHEN 2025 - year(p.DateOfBirth) BETWEEN 25 AND 30 THEN 1 ELSE 0 END
           AS AgeBetween25And30,
         CASE WHEN st.mg >= 3 THEN 1 ELSE 0 END AS Scored3PlusGoalsInMatch,
         CAST(coalesce(st.m, 0) // 90 AS VARCHAR) || ' match ' ||
           CAST(coalesce(st.m, 0) % 90 AS VARCHAR) || ' min' AS EstimatedMatchesPlayed,
         CASE WHEN lower(rtrim(tm.Country)) = 'france' THEN 1 ELSE 0 END AS PlayedInFrance,
         arr.fr AS DateJoinedFrenchTeam,
         CASE WHEN lower(rtrim(tm.Country)) = 'germany' THEN 1 ELSE 0 END AS PlayedInGermany,
         arr.de AS DateJoinedGermanTeam
  FROM clean_players p
  LEFT JOIN teams_d tm ON tm.TeamID = p.TeamID
  LEFT JOIN st ON st.PlayerID = p.PlayerID
  LEFT JOIN arr ON arr.PlayerID = p.PlayerID)
"""
_PROFILE_COLUMNS = """
SELECT PlayerID, PlayerName, CurrentTeam, TotalGoals, TotalAssists, AverageMinutesPlayed,
       PlayedOver300Min, AgeBetween25And30, Scored3PlusGoalsInMatch, EstimatedMatchesPlayed,
       PlayedInFrance, DateJoinedFrenchTeam, PlayedInGermany, DateJoinedGermanTeam FROM prof"""

_SNAPSHOT_PROFILE = _PROFILE.format(stats="clean_stats", transfers="clean_transfers")
PLAYER_PROFILE = _SNAPSHOT_PROFILE + _PROFILE_COLUMNS
PLAYER_PROFILE_CASCADE = (_PROFILE.format(stats="cascade_stats", transfers="cascade_transfers")
                          + _PROFILE_COLUMNS)

CURRENT_TEAM = _SNAPSHOT_PROFILE + "SELECT PlayerID, TeamID, CurrentTeam, Country FROM prof"
PLAYER_STAT_TOTALS = _SNAPSHOT_PROFILE + """
SELECT PlayerID, stat_rows, TotalGoals, TotalAssists, total_minutes, AverageMinutesPlayed,
       max_goals FROM prof"""
PLAYER_FLAGS = _SNAPSHOT_PROFILE + """
SELECT PlayerID, PlayedOver300Min, AgeBetween25And30, Scored3PlusGoalsInMatch FROM prof"""
ESTIMATED_MATCHES = _SNAPSHOT_PROFILE + """
SELECT PlayerID, total_minutes, EstimatedMatchesPlayed FROM prof"""
COUNTRY_FLAGS = _SNAPSHOT_PROFILE + "SELECT PlayerID, PlayedInFrance, PlayedInGermany FROM prof"
FIRST_ARRIVAL_BY_COUNTRY = _SNAPSHOT_PROFILE + """
SELECT PlayerID, DateJoinedFrenchTeam, DateJoinedGermanTeam FROM prof"""

TOP_SCORERS = _SNAPSHOT_PROFILE + """
SELECT CAST(row_number() OVER (ORDER BY TotalGoals DESC, PlayerID) AS INTEGER) AS rank,
       PlayerID, PlayerName, CurrentTeam, TotalGoals
FROM prof ORDER BY TotalGoals DESC, PlayerID LIMIT 10"""

TEAM_PROFILE_ROLLUP = _SNAPSHOT_PROFILE + """
SELECT t.TeamID, t.TeamName, CAST(count(p.PlayerID) AS BIGINT) AS players,
       CAST(coalesce(sum(p.TotalGoals), 0) AS BIGINT) AS total_goals,
       CAST(coalesce(sum(p.TotalAssists), 0) AS BIGINT) AS total_assists,
       CAST(coalesce(sum(p.total_minutes), 0) AS BIGINT) AS total_minutes,
       CAST(count(*) FILTER (WHERE p.PlayedOver300Min = 1) AS BIGINT) AS players_over_300
FROM teams_d t LEFT JOIN prof p ON p.TeamID = t.TeamID
WHERE t.TeamID IS NOT NULL GROUP BY t.TeamID, t.TeamName"""

COUNTRY_PROFILE_ROLLUP = _SNAPSHOT_PROFILE + """,
per_team AS (SELECT t.TeamID, lower(rtrim(t.Country)) AS country,
                    count(p.PlayerID) AS players, coalesce(sum(p.TotalGoals), 0) AS goals
             FROM teams_d t LEFT JOIN prof p ON p.TeamID = t.TeamID
             WHERE t.TeamID IS NOT NULL GROUP BY t.TeamID, t.Country)
SELECT country, CAST(count(*) AS BIGINT) AS teams, CAST(sum(players) AS BIGINT) AS players,
       CAST(sum(goals) AS BIGINT) AS total_goals
FROM per_team GROUP BY country"""

FIRST_ARRIVAL_ALL_COUNTRIES = CLEANED_TABLES + """
SELECT t.PlayerID, lower(rtrim(d.Country)) AS country, min(t.TransferDate) AS first_arrival,
       CAST(count(*) AS BIGINT) AS transfers
FROM clean_transfers t JOIN teams_d d ON d.TeamID = t.ToTeamID
WHERE d.Country IS NOT NULL AND t.PlayerID IN (SELECT PlayerID FROM clean_players)
GROUP BY t.PlayerID, lower(rtrim(d.Country))"""

MATCH_PARTICIPATION = CLEANED_TABLES + """
SELECT m.MatchID, CAST(count(s.MatchID) AS BIGINT) AS stat_rows,
       CAST(count(DISTINCT s.PlayerID) AS BIGINT) AS players,
       CAST(coalesce(sum(s.Goals), 0) AS BIGINT) AS goals,
       CAST(coalesce(sum(s.MinutesPlayed), 0) AS BIGINT) AS minutes,
       CAST(coalesce(sum(s.RedCards), 0) AS BIGINT) AS red_cards
FROM clean_matches m LEFT JOIN clean_stats s ON s.MatchID = m.MatchID
GROUP BY m.MatchID"""

TEAM_MATCH_ACTIVITY = CLEANED_TABLES + """,
sides AS (SELECT HomeTeamID AS TeamID, true AS home, MatchDate FROM clean_matches
          UNION ALL SELECT AwayTeamID, false, MatchDate FROM clean_matches)
SELECT t.TeamID, CAST(count(*) FILTER (WHERE s.home) AS BIGINT) AS home_matches,
       CAST(count(*) FILTER (WHERE NOT s.home) AS BIGINT) AS away_matches,
       min(s.MatchDate) AS first_match, max(s.MatchDate) AS last_match
FROM teams_d t LEFT JOIN sides s ON s.TeamID = t.TeamID
WHERE t.TeamID IS NOT NULL GROUP BY t.TeamID"""

LATE_STAT_ROWS = CLEANED_TABLES + """
SELECT s.PlayerID, s.MatchID, m.MatchDate, s.RecordedAt,
       CAST(floor(epoch_us(s.RecordedAt - m.MatchDate) / 3600000000) AS BIGINT) AS lateness_hours
FROM player_stats s JOIN matches_d m ON m.MatchID = s.MatchID
WHERE s.RecordedAt > m.MatchDate + INTERVAL 30 DAY"""

PLAYER_CAREER_PATH = CLEANED_TABLES + """,
ordered AS (
  SELECT *, row_number() OVER w AS step, lag(TransferDate) OVER w AS prev_date,
         lag(ToTeamID) OVER w AS previous_to_team
  FROM clean_transfers
  WINDOW w AS (PARTITION BY PlayerID ORDER BY TransferDate ASC NULLS LAST, TransferID))
SELECT TransferID, PlayerID, CAST(step AS INTEGER) AS step, FromTeamID, ToTeamID, TransferDate,
       CAST(TransferDate - prev_date AS INTEGER) AS days_since_previous, previous_to_team
FROM ordered"""

TRANSFER_CHAIN_BREAKS = PLAYER_CAREER_PATH.replace(
    """SELECT TransferID, PlayerID, CAST(step AS INTEGER) AS step, FromTeamID, ToTeamID, TransferDate,
       CAST(TransferDate - prev_date AS INTEGER) AS days_since_previous, previous_to_team
FROM ordered""",
    """SELECT TransferID, PlayerID, CAST(step AS INTEGER) AS step,
       previous_to_team AS expected_from, FromTeamID
FROM ordered WHERE step > 1 AND FromTeamID <> previous_to_team""")

CURRENT_TEAM_MISMATCH = CLEANED_TABLES + """,
latest AS (SELECT PlayerID, ToTeamID, TransferDate, TransferID FROM clean_transfers
           WHERE TransferDate IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY PlayerID
                                      ORDER BY TransferDate DESC, TransferID DESC) = 1)
SELECT p.PlayerID, p.TeamID, l.ToTeamID AS last_to_team, l.TransferDate AS last_transfer_date,
       l.TransferID AS last_transfer_id
FROM clean_players p JOIN latest l ON l.PlayerID = p.PlayerID WHERE p.TeamID <> l.ToTeamID"""

TRANSFER_COUNTRY_FLOWS = CLEANED_TABLES + """
SELECT lower(rtrim(f.Country)) AS from_country, lower(rtrim(d.Country)) AS to_country,
       CAST(count(*) AS BIGINT) AS transfers, CAST(sum(t.Fee) AS DECIMAL(28, 2)) AS total_fee,
       min(t.TransferDate) AS first_date, max(t.TransferDate) AS last_date
FROM clean_transfers t JOIN teams_d f ON f.TeamID = t.FromTeamID
JOIN teams_d d ON d.TeamID = t.ToTeamID
GROUP BY lower(rtrim(f.Country)), lower(rtrim(d.Country))"""

EXACT_DUPLICATE_STAT_ROWS = """
SELECT PlayerID, MatchID, Goals, Assists, YellowCards, RedCards, MinutesPlayed, RecordedAt,
       CAST(count(*) AS BIGINT) AS copies
FROM player_stats
GROUP BY ALL HAVING count(*) > 1"""

ISSUE_HISTORY_TREND = """
SELECT CAST(ErrorDateTime AS DATE) AS run_date, TableName, ErrorType,
       CAST(count(*) AS BIGINT) AS entries,
       CAST(sum(CAST(regexp_extract(ErrorDescription, '^([0-9]+) ', 1) AS BIGINT)) AS BIGINT)
         AS affected_rows,
       CAST(count(DISTINCT ErrorDescription) AS BIGINT) AS distinct_descriptions
FROM quality_errors GROUP BY ALL"""

ISSUE_LOG_REPEATS = """
SELECT ErrorID, first_value(ErrorID) OVER w AS first_error_id,
       CAST(row_number() OVER w AS INTEGER) AS occurrence, row_number() OVER w > 1 AS is_repeat,
       first_value(ErrorDateTime) OVER w AS first_logged_at
FROM quality_errors
WINDOW w AS (PARTITION BY TableName, ErrorType, ErrorDescription ORDER BY ErrorID)"""

PRIMARY_KEY_CHECK = """
WITH rows_by_key AS (
  SELECT 'Teams' AS table_name, TeamID AS k, count(*) AS n,
         count(DISTINCT (TeamName, Country, City, Stadium, Manager)) AS variants
  FROM teams GROUP BY TeamID
  UNION ALL
  SELECT 'Players', PlayerID, count(*),
         count(DISTINCT (Name, TeamID, DateOfBirth, ContractUntil, Nationality, MarketValue))
  FROM players GROUP BY PlayerID
  UNION ALL
  SELECT 'Matches', MatchID, count(*),
         count(DISTINCT (HomeTeamID, AwayTeamID, MatchDate, HomeScore, AwayScore, Referee))
  FROM matches GROUP BY MatchID
  UNION ALL
  SELECT 'PlayerTransfers', TransferID, count(*),
         count(DISTINCT (PlayerID, FromTeamID, ToTeamID, TransferDate, Fee))
  FROM player_transfers GROUP BY TransferID)
SELECT table_name, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS duplicate_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE k IS NOT NULL AND n > 1), 0) AS BIGINT) AS extra_rows,
       CAST(count(*) FILTER (WHERE k IS NOT NULL AND n > 1 AND variants > 1) AS BIGINT)
         AS conflicting_keys
FROM rows_by_key GROUP BY table_name"""

CONTRACT_EXPIRY_OUTLOOK = CLEANED_TABLES + """,
q AS (SELECT TeamID, CAST(date_trunc('quarter', ContractUntil) AS DATE) AS quarter_start,
             CAST(datediff('month', DATE '2025-01-01',
                           CAST(date_trunc('quarter', ContractUntil) AS DATE)) / 3 AS INTEGER)
               AS quarter
      FROM clean_players WHERE ContractUntil >= TIMESTAMP '2025-01-15 12:00:00')
SELECT TeamID, quarter, quarter_start, CAST(count(*) AS BIGINT) AS players
FROM q WHERE quarter <= 4 GROUP BY TeamID, quarter, quarter_start"""

# Exact values: the jobs compute these exactly, well inside their stated error bounds.
APPROX_DISTINCT_PLAYERS_PER_TEAM = CLEANED_TABLES + """
SELECT p.TeamID, CAST(count(DISTINCT s.PlayerID) AS DOUBLE) AS distinct_players,
       CAST(count(*) AS BIGINT) AS stat_rows
FROM clean_stats s JOIN clean_players p ON p.PlayerID = s.PlayerID
GROUP BY p.TeamID"""

APPROX_MINUTES_QUANTILES = CLEANED_TABLES + """,
v AS (SELECT p.TeamID, s.MinutesPlayed AS m
      FROM clean_stats s JOIN clean_players p ON p.PlayerID = s.PlayerID
      WHERE s.MinutesPlayed IS NOT NULL),
h AS (SELECT TeamID, m, count(*) AS c FROM v GROUP BY TeamID, m),
r AS (SELECT TeamID, m,
             sum(c) OVER (PARTITION BY TeamID ORDER BY m) AS cum,
             sum(c) OVER (PARTITION BY TeamID) AS n
      FROM h)
SELECT TeamID, CAST(max(n) AS BIGINT) AS n,
       CAST(min(m) FILTER (WHERE cum >= ceil(0.5 * n)) AS INTEGER) AS p50,
       CAST(min(m) FILTER (WHERE cum >= ceil(0.9 * n)) AS INTEGER) AS p90
FROM r GROUP BY TeamID"""

# Columns of the five typed tables: (table, key, [(column, is_text), ...]).
TYPED_COLUMNS = (
    ("teams", "TeamID", [("TeamID", False), ("TeamName", True), ("Country", True),
                         ("City", True), ("Stadium", True), ("Manager", True), ("_row", False)]),
    ("players", "PlayerID", [("PlayerID", False), ("Name", True), ("TeamID", False),
                             ("DateOfBirth", False), ("ContractUntil", True),
                             ("Nationality", True), ("MarketValue", False), ("_row", False)]),
    ("matches", "MatchID", [("MatchID", False), ("HomeTeamID", False), ("AwayTeamID", False),
                            ("MatchDate", False), ("HomeScore", False), ("AwayScore", False),
                            ("Referee", True), ("_row", False)]),
    ("player_stats", None, [("PlayerID", False), ("MatchID", False), ("Goals", False),
                            ("Assists", False), ("YellowCards", False), ("RedCards", False),
                            ("MinutesPlayed", False), ("RecordedAt", False)]),
    ("player_transfers", "TransferID", [("TransferID", False), ("PlayerID", False),
                                        ("FromTeamID", False), ("ToTeamID", False),
                                        ("TransferDate", False), ("Fee", False), ("_row", False)]),
)
_DISPLAY = {"teams": "Teams", "players": "Players", "matches": "Matches",
            "player_transfers": "PlayerTransfers"}

COLUMN_NULL_PROFILE = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS nulls, "
    + (f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) = '') AS BIGINT)"
       if text else "CAST(NULL AS BIGINT)")
    + f" AS blanks FROM {t}"
    for t, _, cols in TYPED_COLUMNS for c, text in cols)


def _differs(c: str) -> str:
    return f"(count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)))"


def _key_groups(t: str, key: str, cols) -> str:
    others = sorted(c for c, _ in cols if c != "_row")
    names = ", ".join(f"CASE WHEN {_differs(c)} THEN '{c}' END" for c in others)
    return (f"SELECT '{_DISPLAY[t]}' AS table_name, {key} AS key_value, "
            f"CAST(min(_row) AS BIGINT) AS kept_row, CAST(count(*) AS BIGINT) AS copies, "
            f"list_filter([{names}], lambda x: x IS NOT NULL) AS differing_columns "
            f"FROM {t} GROUP BY {key}")


_KEY_GROUPS = "\nUNION ALL ".join(_key_groups(t, k, cols) for t, k, cols in TYPED_COLUMNS if k)

DEDUP_KEEP_FIRST = f"""
WITH g AS ({_KEY_GROUPS})
SELECT table_name, key_value, kept_row, copies, copies - 1 AS discarded,
       len(differing_columns) > 0 AS conflicting
FROM g"""

DUPLICATE_KEY_CONFLICTS = f"""
WITH g AS ({_KEY_GROUPS})
SELECT table_name, key_value, copies, kept_row, differing_columns FROM g WHERE copies > 1"""

ISSUE_LOG_APPEND = _ISSUES + """
SELECT ErrorID, TableName, ErrorType, ErrorDescription, ErrorDateTime,
       CAST(NULL AS VARCHAR) AS RunID, CAST(NULL AS INTEGER) AS Seq,
       CAST(NULL AS BIGINT) AS AffectedRows
FROM quality_errors
UNION ALL
SELECT (SELECT coalesce(max(ErrorID), 0) FROM quality_errors)
         + row_number() OVER (ORDER BY Seq), TableName, ErrorType, ErrorDescription,
       TIMESTAMP '2025-01-15 12:00:00', 'run-1', Seq, AffectedRows
FROM issues"""

ISSUE_LOG_RERUN = _ISSUES + """,
k AS (SELECT count(*) AS k FROM issues),
runs AS (SELECT 'run-1' AS RunID, 0 AS r UNION ALL SELECT 'run-2', 1)
SELECT runs.RunID, i.Seq,
       (SELECT coalesce(max(ErrorID), 0) FROM quality_errors) + runs.r * (SELECT k FROM k)
         + row_number() OVER (PARTITION BY runs.RunID ORDER BY i.Seq) AS ErrorID,
       i.TableName, i.ErrorType, i.ErrorDescription, TIMESTAMP '2025-01-15 12:00:00' AS ErrorDateTime,
       i.AffectedRows
FROM issues i, runs"""

FULL_REFRESH_LOAD = _COUNTS + """
SELECT table_name, after_fk AS expected, after_fk AS actual, true AS success,
       CAST(NULL AS VARCHAR) AS error
FROM counts"""

_ORPHAN_ROWS = """,
orphan_rows AS (
  SELECT 'Teams' AS table_name, 0 AS orphans
  UNION ALL SELECT 'Players', count(*) FROM clean_players
    WHERE TeamID IS NOT NULL AND TeamID NOT IN (SELECT TeamID FROM team_keys)
  UNION ALL SELECT 'Matches', count(*) FROM clean_matches
    WHERE (HomeTeamID IS NOT NULL AND HomeTeamID NOT IN (SELECT TeamID FROM team_keys))
       OR (AwayTeamID IS NOT NULL AND AwayTeamID NOT IN (SELECT TeamID FROM team_keys))
  UNION ALL SELECT 'PlayerStats', count(*) FROM clean_stats
    WHERE (PlayerID IS NOT NULL AND PlayerID NOT IN (SELECT PlayerID FROM clean_players))
       OR (MatchID IS NOT NULL AND MatchID NOT IN (SELECT MatchID FROM clean_matches))
  UNION ALL SELECT 'PlayerTransfers', count(*) FROM clean_transfers
    WHERE (PlayerID IS NOT NULL AND PlayerID NOT IN (SELECT PlayerID FROM clean_players))
       OR (FromTeamID IS NOT NULL AND FromTeamID NOT IN (SELECT TeamID FROM team_keys))
       OR (ToTeamID IS NOT NULL AND ToTeamID NOT IN (SELECT TeamID FROM team_keys)))
"""

REFRESH_END_TO_END = _COUNTS + _ORPHAN_ROWS + """
SELECT c.table_name, c.after_fk AS expected, c.after_fk AS actual, true AS success,
       CAST(NULL AS VARCHAR) AS error, CAST(o.orphans AS BIGINT) AS orphans,
       'SUCCESS' AS run_status
FROM counts c JOIN orphan_rows o USING (table_name)"""

STREAM_RULE_COUNTS = _COUNTS + """
SELECT CAST(rows_in AS BIGINT) AS rows_seen, CAST(flagged AS BIGINT) AS red_cards_capped,
       CAST(after_self - after_fk AS BIGINT) AS fk_rejected,
       CAST(after_fk AS BIGINT) AS rows_kept
FROM counts WHERE table_name = 'PlayerStats'"""

STREAM_PLAYER_TOTALS = CLEANED_TABLES + """
SELECT PlayerID, CAST(count(*) AS BIGINT) AS stat_rows,
       CAST(coalesce(sum(Goals), 0) AS BIGINT) AS goals,
       CAST(coalesce(sum(Assists), 0) AS BIGINT) AS assists,
       CAST(coalesce(sum(MinutesPlayed), 0) AS BIGINT) AS minutes,
       max(RecordedAt) AS last_recorded
FROM clean_stats GROUP BY PlayerID"""

STREAM_STATS_BY_MATCH_DAY = CLEANED_TABLES + """
SELECT CAST(m.MatchDate AS DATE) AS match_day, CAST(count(*) AS BIGINT) AS stat_rows,
       CAST(coalesce(sum(s.Goals), 0) AS BIGINT) AS goals,
       CAST(coalesce(sum(s.MinutesPlayed), 0) AS BIGINT) AS minutes
FROM player_stats s JOIN matches_d m ON m.MatchID = s.MatchID
WHERE m.MatchDate IS NOT NULL AND s.RecordedAt <= m.MatchDate + INTERVAL 30 DAY
GROUP BY CAST(m.MatchDate AS DATE)"""

_ORPHAN_AUDIT_BODY = ORPHAN_AUDIT[len(CLEANED_TABLES):]

RUN_SUMMARY = _ISSUES + f"""
SELECT 5 AS tables_succeeded, 0 AS tables_failed,
       CAST((SELECT count(*) FROM issues) AS INTEGER) AS issues,
       CAST((SELECT sum(orphan_rows) FROM ({_ORPHAN_AUDIT_BODY})) AS BIGINT) AS orphans,
       'SUCCESS' AS status"""

CLEAN_DATASET = _ISSUES + """
SELECT c.table_name, c.rows_in, c.after_fk AS rows_out, c.rows_in - c.after_fk AS rows_dropped,
       CAST((SELECT count(*) FROM issues i WHERE i.TableName = c.table_name) AS INTEGER) AS issues
FROM counts c"""

QUARANTINE_REJECTED_ROWS = CLEANED_TABLES + """
SELECT 'Teams' AS table_name, _row AS source_row, TeamID AS key_value,
       CAST(NULL AS BIGINT) AS player_id, CAST(NULL AS BIGINT) AS match_id,
       'duplicate_key' AS reason
FROM teams WHERE _row NOT IN (SELECT _row FROM teams_d)
UNION ALL SELECT 'Players', _row, PlayerID, NULL, NULL, 'duplicate_key'
  FROM players WHERE _row NOT IN (SELECT _row FROM players_d)
UNION ALL SELECT 'Matches', _row, MatchID, NULL, NULL, 'duplicate_key'
  FROM matches WHERE _row NOT IN (SELECT _row FROM matches_d)
UNION ALL SELECT 'PlayerTransfers', _row, TransferID, NULL, NULL, 'duplicate_key'
  FROM player_transfers WHERE _row NOT IN (SELECT _row FROM transfers_d)
UNION ALL SELECT 'Matches', _row, MatchID, NULL, NULL, 'self_reference'
  FROM matches_d WHERE coalesce(HomeTeamID = AwayTeamID, false)
UNION ALL SELECT 'PlayerTransfers', _row, TransferID, NULL, NULL, 'self_reference'
  FROM transfers_d WHERE coalesce(FromTeamID = ToTeamID, false)
UNION ALL SELECT 'Players', _row, PlayerID, NULL, NULL, 'foreign_key'
  FROM players_d WHERE _row NOT IN (SELECT _row FROM clean_players)
UNION ALL SELECT 'Matches', _row, MatchID, NULL, NULL, 'foreign_key'
  FROM matches_s WHERE _row NOT IN (SELECT _row FROM clean_matches)
UNION ALL SELECT 'PlayerTransfers', _row, TransferID, NULL, NULL, 'foreign_key'
  FROM transfers_s WHERE _row NOT IN (SELECT _row FROM clean_transfers)
UNION ALL SELECT 'PlayerStats', NULL, NULL, PlayerID, MatchID, 'foreign_key'
  FROM stats_c WHERE NOT (coalesce(PlayerID IN (SELECT PlayerID FROM players_d), false)
                          AND coalesce(MatchID IN (SELECT MatchID FROM matches_s), false))"""

# Rounds of the fixpoint: teams never lose rows, so players and matches settle
# in round 1 and stats and transfers (checked against them) in round 2.
FK_CASCADE_FIXPOINT = _COUNTS + """,
r AS (SELECT table_name, after_cascade AS rows,
             CASE WHEN after_cascade < after_fk THEN 2
                  WHEN after_fk < after_self THEN 1 ELSE 0 END AS last_round
      FROM counts)
SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(last_round AS INTEGER) AS last_round,
       CAST((SELECT max(last_round) FROM r) AS INTEGER) AS rounds
FROM r"""

# Query name -> reference SQL, for the queries whose result SQL can state.
TEAM_SEASON_RESULTS = CLEANED_TABLES + """,
scored AS (SELECT * FROM clean_matches
           WHERE MatchDate IS NOT NULL AND HomeScore IS NOT NULL AND AwayScore IS NOT NULL),
sides AS (SELECT HomeTeamID AS TeamID, MatchDate, HomeScore AS own, AwayScore AS other FROM scored
          UNION ALL SELECT AwayTeamID, MatchDate, AwayScore, HomeScore FROM scored)
SELECT TeamID, CAST(year(MatchDate - INTERVAL 6 MONTH) AS INTEGER) AS season, count(*) AS played,
       count(*) FILTER (own > other) AS won, count(*) FILTER (own = other) AS drawn,
       count(*) FILTER (own < other) AS lost,
       CAST(sum(own) AS BIGINT) AS goals_for, CAST(sum(other) AS BIGINT) AS goals_against
FROM sides GROUP BY ALL"""

CURRENT_CLUBS = CLEANED_TABLES + """,
moves AS (SELECT PlayerID, count(*) AS transfers,
                 max({'at': TransferDate, 'id': TransferID, 'team': ToTeamID})
                     FILTER (TransferDate IS NOT NULL) AS last
          FROM clean_transfers GROUP BY PlayerID)
SELECT p.PlayerID, coalesce(m.last.team, p.TeamID) AS TeamID, m.last.at AS since,
       coalesce(m.transfers, 0) AS transfers
FROM clean_players p LEFT JOIN moves m ON m.PlayerID = p.PlayerID"""

STAT_ROWS_PER_MATCH_CHECK = CLEANED_TABLES + """
SELECT MatchID, count(DISTINCT PlayerID) AS players, count(*) AS stat_rows,
       count(DISTINCT PlayerID) - 32 AS excess
FROM clean_stats GROUP BY MatchID HAVING count(DISTINCT PlayerID) > 32"""

PLAYER_CLUB_RECORD = CLEANED_TABLES + """,
played AS (SELECT s.*, m.MatchDate, p.TeamID AS own FROM clean_stats s
           JOIN matches_d m ON m.MatchID = s.MatchID JOIN clean_players p ON p.PlayerID = s.PlayerID
           WHERE m.MatchDate IS NOT NULL),
moves AS (SELECT *, row_number() OVER (PARTITION BY PlayerID ORDER BY TransferDate, TransferID) AS n
          FROM clean_transfers WHERE TransferDate IS NOT NULL),
days AS (SELECT DISTINCT PlayerID, CAST(MatchDate AS DATE) AS day FROM played),
clubs AS (SELECT d.PlayerID, d.day, coalesce(
            arg_max(t.ToTeamID, t.n) FILTER (t.TransferDate <= d.day), arg_min(t.FromTeamID, t.n)) AS club
          FROM days d JOIN moves t ON t.PlayerID = d.PlayerID GROUP BY ALL)
SELECT p.PlayerID, coalesce(c.club, p.own) AS TeamID, count(*) AS stat_rows,
       CAST(coalesce(sum(Goals), 0) AS BIGINT) AS goals, CAST(coalesce(sum(Assists), 0) AS BIGINT) AS assists,
       CAST(coalesce(sum(MinutesPlayed), 0) AS BIGINT) AS minutes,
       min(MatchDate) AS first_match, max(MatchDate) AS last_match
FROM played p LEFT JOIN clubs c ON c.PlayerID = p.PlayerID AND c.day = CAST(p.MatchDate AS DATE)
GROUP BY ALL"""

MONTHLY_TOTALS = CLEANED_TABLES + """,
dated AS (SELECT s.*, CAST(date_trunc('month', m.MatchDate) AS DATE) AS month
          FROM clean_stats s LEFT JOIN matches_d m ON m.MatchID = s.MatchID),
months AS (SELECT month, bool_or(RecordedAt >= TIMESTAMP '2025-01-15 12:00:00') AS rewritten
           FROM dated GROUP BY month)
SELECT d.month, PlayerID, count(*) AS stat_rows,
       CAST(coalesce(sum(Goals), 0) AS BIGINT) AS goals, CAST(coalesce(sum(Assists), 0) AS BIGINT) AS assists,
       CAST(coalesce(sum(MinutesPlayed), 0) AS BIGINT) AS minutes, any_value(rewritten) AS rewritten
FROM dated d JOIN months ON d.month IS NOT DISTINCT FROM months.month GROUP BY d.month, PlayerID"""

OVERLAPPING_APPEARANCES = CLEANED_TABLES + """,
seen AS (SELECT s.PlayerID, s.MatchID, m.MatchDate, count(*) AS stat_rows
         FROM clean_stats s JOIN matches_d m ON m.MatchID = s.MatchID
         WHERE m.MatchDate IS NOT NULL GROUP BY ALL)
SELECT a.PlayerID, a.MatchID, a.MatchDate, count(*) AS clashes, any_value(a.stat_rows) AS stat_rows
FROM seen a JOIN seen b ON a.PlayerID = b.PlayerID AND a.MatchID <> b.MatchID
  AND b.MatchDate > a.MatchDate - INTERVAL 90 MINUTE AND b.MatchDate < a.MatchDate + INTERVAL 90 MINUTE
GROUP BY a.PlayerID, a.MatchID, a.MatchDate"""

ISSUE_LOG_LATEST_RUN = """
WITH runs AS (
  SELECT CAST(ErrorDateTime AS DATE) AS run, row_number() OVER (ORDER BY CAST(ErrorDateTime AS DATE) DESC) AS age,
         list({'t': TableName, 'e': ErrorType, 'd': ErrorDescription} ORDER BY ErrorID) AS entries
  FROM quality_errors GROUP BY CAST(ErrorDateTime AS DATE)),
own AS (
  SELECT r.run, r.age, unnest(CASE WHEN len(r.entries) > len(b.entries) AND r.entries[:len(b.entries)] = b.entries
                                   THEN r.entries[len(b.entries) + 1:] ELSE r.entries END) AS entry,
         generate_subscripts(CASE WHEN len(r.entries) > len(b.entries) AND r.entries[:len(b.entries)] = b.entries
                                  THEN r.entries[len(b.entries) + 1:] ELSE r.entries END, 1) AS place
  FROM runs r LEFT JOIN runs b ON b.age = r.age + 1 WHERE r.age <= 2),
last AS (SELECT entry.t AS TableName, entry.e AS ErrorType, age, arg_max(entry.d, place) AS text
         FROM own GROUP BY ALL),
numbers AS (SELECT *, CASE WHEN regexp_full_match(split_part(text, ' ', 1), '[0-9]+') AND contains(text, ' ')
                           THEN CAST(split_part(text, ' ', 1) AS BIGINT) END AS n FROM last),
pairs AS (SELECT TableName, ErrorType,
                 CASE WHEN bool_or(age = 1) THEN max(n) FILTER (age = 1) ELSE 0 END AS latest_rows,
                 CASE WHEN (SELECT max(age) FROM runs) = 1 THEN NULL
                      WHEN bool_or(age = 2) THEN max(n) FILTER (age = 2) ELSE 0 END AS previous_rows
          FROM numbers GROUP BY ALL)
SELECT TableName, ErrorType, (SELECT run FROM runs WHERE age = 1) AS latest_run,
       (SELECT run FROM runs WHERE age = 2) AS previous_run, latest_rows, previous_rows,
       latest_rows - previous_rows AS change
FROM pairs"""

ORACLES = {
    "overlapping_appearances": OVERLAPPING_APPEARANCES,
    "team_season_results": TEAM_SEASON_RESULTS,
    "stream_current_club": CURRENT_CLUBS,
    "stat_rows_per_match_check": STAT_ROWS_PER_MATCH_CHECK,
    "player_club_record": PLAYER_CLUB_RECORD,
    "monthly_totals_backfill": MONTHLY_TOTALS,
    "issue_log_latest_run": ISSUE_LOG_LATEST_RUN,
    "player_profile": PLAYER_PROFILE,
    "player_profile_cascade": PLAYER_PROFILE_CASCADE,
    "clean_teams": CLEAN_TEAMS,
    "clean_players": CLEAN_PLAYERS,
    "clean_matches": CLEAN_MATCHES,
    "clean_player_stats": CLEAN_PLAYER_STATS,
    "clean_transfers": CLEAN_TRANSFERS,
    "dedup_players": DEDUP_PLAYERS,
    "dedup_matches": DEDUP_MATCHES,
    "dedup_transfers": DEDUP_TRANSFERS,
    "drop_self_matches": DROP_SELF_MATCHES,
    "drop_self_transfers": DROP_SELF_TRANSFERS,
    "cap_red_cards": CAP_RED_CARDS,
    "expired_contracts": EXPIRED_CONTRACTS,
    "required_team_fields": REQUIRED_TEAM_FIELDS,
    "age_year_difference": AGE_YEAR_DIFFERENCE,
    "key_domains": KEY_DOMAINS,
    "fk_filter_players": FK_FILTER_PLAYERS,
    "fk_filter_matches": FK_FILTER_MATCHES,
    "fk_filter_player_stats": FK_FILTER_PLAYER_STATS,
    "fk_filter_transfers": FK_FILTER_TRANSFERS,
    "stage_counts": STAGE_COUNTS,
    "fk_cascade_counts": FK_CASCADE_COUNTS,
    "fk_rejection_counts": FK_REJECTION_COUNTS,
    "data_quality_scorecard": DATA_QUALITY_SCORECARD,
    "rule_violation_counts": RULE_VIOLATION_COUNTS,
    "quality_issues": QUALITY_ISSUES,
    "orphan_audit": ORPHAN_AUDIT,
    "current_team": CURRENT_TEAM,
    "player_stat_totals": PLAYER_STAT_TOTALS,
    "player_flags": PLAYER_FLAGS,
    "estimated_matches": ESTIMATED_MATCHES,
    "country_flags": COUNTRY_FLAGS,
    "first_arrival_by_country": FIRST_ARRIVAL_BY_COUNTRY,
    "top_scorers": TOP_SCORERS,
    "team_profile_rollup": TEAM_PROFILE_ROLLUP,
    "country_profile_rollup": COUNTRY_PROFILE_ROLLUP,
    "first_arrival_all_countries": FIRST_ARRIVAL_ALL_COUNTRIES,
    "match_participation": MATCH_PARTICIPATION,
    "team_match_activity": TEAM_MATCH_ACTIVITY,
    "late_stat_rows": LATE_STAT_ROWS,
    "player_career_path": PLAYER_CAREER_PATH,
    "transfer_chain_breaks": TRANSFER_CHAIN_BREAKS,
    "current_team_mismatch": CURRENT_TEAM_MISMATCH,
    "transfer_country_flows": TRANSFER_COUNTRY_FLOWS,
    "exact_duplicate_stat_rows": EXACT_DUPLICATE_STAT_ROWS,
    "issue_history_trend": ISSUE_HISTORY_TREND,
    "issue_log_repeats": ISSUE_LOG_REPEATS,
    "primary_key_check": PRIMARY_KEY_CHECK,
    "contract_expiry_outlook": CONTRACT_EXPIRY_OUTLOOK,
    "approx_distinct_players_per_team": APPROX_DISTINCT_PLAYERS_PER_TEAM,
    "approx_minutes_quantiles": APPROX_MINUTES_QUANTILES,
    "column_null_profile": COLUMN_NULL_PROFILE,
    "dedup_keep_first": DEDUP_KEEP_FIRST,
    "duplicate_key_conflicts": DUPLICATE_KEY_CONFLICTS,
    "issue_log_append": ISSUE_LOG_APPEND,
    "issue_log_rerun": ISSUE_LOG_RERUN,
    "refresh_restart": QUALITY_ISSUES,
    "full_refresh_load": FULL_REFRESH_LOAD,
    "refresh_end_to_end": REFRESH_END_TO_END,
    "publish_player_view": PLAYER_PROFILE,
    "stream_player_stats_clean": CLEAN_PLAYER_STATS,
    "stream_transfer_dedup": DEDUP_TRANSFERS,
    "stream_player_profile": PLAYER_PROFILE,
    "stream_rule_counts": STREAM_RULE_COUNTS,
    "stream_player_totals": STREAM_PLAYER_TOTALS,
    "stream_stats_by_match_day": STREAM_STATS_BY_MATCH_DAY,
    "run_summary": RUN_SUMMARY,
    "clean_dataset": CLEAN_DATASET,
    "quarantine_rejected_rows": QUARANTINE_REJECTED_ROWS,
    "fk_cascade_fixpoint": FK_CASCADE_FIXPOINT,
}
