"""DuckDB SQL of the curated tables, for checking the DataFrame plans."""

#: DuckDB SQL for the curated tables, as common table expressions over the
#: landed feed tables registered under their own names. Tests prefix a query's SQL with it and
#: compare the result with the DataFrame plan.
# NaN is tested through its text form: DuckDB 2.0 compares some NaN bit patterns as ordinary
# numbers, while their text is always "nan".
CURATED_CTES = r"""
WITH
c_sched_races AS (SELECT DISTINCT series, year, RoundNumber FROM race_schedule),
c_codes AS (SELECT DISTINCT Abbreviation FROM session_results),
c_lap_checked AS (
  SELECT l.*,
    (l.LapNumber IS NULL OR (CAST(l.LapNumber AS VARCHAR) ILIKE '%nan') OR l.LapNumber <> floor(l.LapNumber)
     OR l.LapNumber < 1) AS no_lap_number,
    NOT EXISTS (SELECT 1 FROM c_sched_races r WHERE r.series = l.series AND r.year = l.year
                AND r.RoundNumber = l.RoundNumber) AS unknown_race,
    NOT EXISTS (SELECT 1 FROM c_codes c WHERE c.Abbreviation = l.Driver) AS unknown_driver
  FROM lap_feed l),
c_lap_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series, year, RoundNumber, Driver, LapNumber
                                 ORDER BY load_order DESC, msg_id DESC) AS rn
    FROM c_lap_checked WHERE NOT (no_lap_number OR unknown_race OR unknown_driver)) t
  WHERE rn = 1),
c_laps AS (
  SELECT series, year, RoundNumber AS round_number, Driver AS driver_id,
    TRY_CAST(LapNumber AS INTEGER) AS lap_number,
    CASE WHEN (CAST(LapTime AS VARCHAR) ILIKE '%nan') OR LapTime = 0 THEN NULL ELSE TRY_CAST(LapTime AS DECIMAL(9,3)) END AS lap_time,
    CASE WHEN (CAST(Sector1Time AS VARCHAR) ILIKE '%nan') OR Sector1Time = 0 THEN NULL ELSE TRY_CAST(Sector1Time AS DECIMAL(9,3)) END AS sector1_time,
    CASE WHEN (CAST(Sector2Time AS VARCHAR) ILIKE '%nan') OR Sector2Time = 0 THEN NULL ELSE TRY_CAST(Sector2Time AS DECIMAL(9,3)) END AS sector2_time,
    CASE WHEN (CAST(Sector3Time AS VARCHAR) ILIKE '%nan') OR Sector3Time = 0 THEN NULL ELSE TRY_CAST(Sector3Time AS DECIMAL(9,3)) END AS sector3_time,
    CASE WHEN (CAST(Position AS VARCHAR) ILIKE '%nan') OR Position = 0 THEN NULL ELSE TRY_CAST(trunc(Position) AS INTEGER) END AS position,
    Compound AS tire_compound,
    CASE WHEN (CAST(TyreLife AS VARCHAR) ILIKE '%nan') OR TyreLife = 0 THEN NULL ELSE TRY_CAST(trunc(TyreLife) AS INTEGER) END AS tire_life
  FROM c_lap_latest),
c_rejects AS (
  SELECT msg_id, series, year, RoundNumber AS round_number, Driver AS driver, LapNumber AS lap_number,
    list_filter([CASE WHEN no_lap_number THEN 'no_lap_number' END,
                 CASE WHEN unknown_race THEN 'unknown_race' END,
                 CASE WHEN unknown_driver THEN 'unknown_driver' END], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY load_order) AS rn FROM c_lap_checked
        WHERE no_lap_number OR unknown_race OR unknown_driver) t
  WHERE rn = 1),
c_numbered AS (
  SELECT *, SUM(CASE WHEN rn1 = 1 OR tire_compound IS DISTINCT FROM prev THEN 1 ELSE 0 END)
      OVER (PARTITION BY series, year, round_number, driver_id ORDER BY lap_number
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stint_number
  FROM (SELECT *, lag(tire_compound) OVER w AS prev, row_number() OVER w AS rn1 FROM c_laps
        WINDOW w AS (PARTITION BY series, year, round_number, driver_id ORDER BY lap_number)) t),
c_stints AS (
  SELECT series, year, round_number, driver_id, CAST(stint_number AS INTEGER) AS stint_number,
    MIN(lap_number) AS start_lap, MAX(lap_number) AS end_lap, MAX(tire_compound) AS tire_compound,
    CAST(COUNT(*) AS INTEGER) AS stint_length,
    CASE WHEN COUNT(lap_time) > 0 THEN CAST(SUM(CAST(lap_time * 1000 AS BIGINT)) AS DOUBLE)
         / (COUNT(lap_time) * 1000) END AS avg_lap_time
  FROM c_numbered GROUP BY series, year, round_number, driver_id, stint_number),
c_sched_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series, year, RoundNumber
                 ORDER BY load_order, msg_id) AS rn FROM race_schedule) t WHERE rn = 1),
c_sched_last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series, year, RoundNumber
                 ORDER BY load_order DESC, msg_id DESC) AS rn FROM race_schedule) t WHERE rn = 1),
c_races AS (
  SELECT f.series, f.year AS season_id, f.RoundNumber AS round_number, l.EventName AS race_name,
    f.Location AS circuit_name, CAST(NULL AS VARCHAR) AS country,
    CAST(f.SessionDate AS DATE) AS race_date, CAST(NULL AS DATE) AS qualifying_date
  FROM c_sched_first f JOIN c_sched_last l USING (series, year, RoundNumber)),
c_race_names AS (SELECT series, season_id AS year, round_number, race_name FROM c_races),
c_team_msgs AS (
  SELECT *, substring(upper(replace(TeamName, ' ', '_')), 1, 10) AS team_id
  FROM session_results WHERE TeamName IS NOT NULL AND TeamName <> ''),
c_teams AS (
  SELECT team_id, TeamName AS team_name, CAST(NULL AS VARCHAR) AS engine_manufacturer,
    CAST(NULL AS VARCHAR) AS country
  FROM (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY load_order, msg_id) AS rn
        FROM c_team_msgs) t WHERE rn = 1),
c_res_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Abbreviation ORDER BY load_order, msg_id) AS rn
                 FROM session_results) t WHERE rn = 1),
c_res_last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Abbreviation ORDER BY load_order DESC, msg_id DESC) AS rn
                 FROM session_results) t WHERE rn = 1),
c_loaded_drivers AS (
  SELECT f.Abbreviation AS driver_id, f.FullName AS driver_name, CAST(NULL AS VARCHAR) AS nationality,
    CAST(NULL AS DATE) AS date_of_birth,
    CASE WHEN l.TeamName <> '' THEN substring(upper(replace(l.TeamName, ' ', '_')), 1, 10) END AS team_id,
    COALESCE(CASE WHEN NOT isnan(TRY_CAST(trim(f.DriverNumber) AS DOUBLE))
                  THEN TRY_CAST(trunc(TRY_CAST(trim(f.DriverNumber) AS DOUBLE)) AS INTEGER) END, 0) AS driver_number
  FROM c_res_first f JOIN c_res_last l USING (Abbreviation)),
c_drivers AS (
  SELECT d.driver_id,
    CASE WHEN k.driver_id IS NOT NULL THEN k.driver_name ELSE d.driver_name END AS driver_name,
    CASE WHEN k.driver_id IS NOT NULL THEN k.nationality ELSE d.nationality END AS nationality,
    CASE WHEN k.driver_id IS NOT NULL THEN
      CASE WHEN regexp_full_match(k.date_of_birth, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(k.date_of_birth AS DATE) END
      ELSE d.date_of_birth END AS date_of_birth,
    d.team_id, d.driver_number
  FROM c_loaded_drivers d LEFT JOIN driver_lookup k ON k.driver_id = d.driver_id),
c_driver_names AS (SELECT driver_id, driver_name FROM c_drivers),
c_sched_results AS (
  SELECT s.* FROM session_results s
  WHERE EXISTS (SELECT 1 FROM c_sched_races r WHERE r.series = s.series AND r.year = s.year
                AND r.RoundNumber = s.RoundNumber)),
c_rr_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series, year, RoundNumber, Abbreviation
                 ORDER BY load_order, msg_id) AS rn FROM c_sched_results) t WHERE rn = 1),
c_rr_last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series, year, RoundNumber, Abbreviation
                 ORDER BY load_order DESC, msg_id DESC) AS rn FROM c_sched_results) t WHERE rn = 1),
c_results AS (
  SELECT f.series, f.year, f.RoundNumber AS round_number, f.Abbreviation AS driver_id,
    CASE WHEN (CAST(l.Position AS VARCHAR) ILIKE '%nan') THEN NULL ELSE TRY_CAST(trunc(l.Position) AS INTEGER) END AS final_position,
    CASE WHEN (CAST(f.Points AS VARCHAR) ILIKE '%nan') THEN NULL ELSE TRY_CAST(f.Points AS DECIMAL(5,2)) END AS points,
    substring(f.Status, 1, 50) AS status
  FROM c_rr_first f JOIN c_rr_last l USING (series, year, RoundNumber, Abbreviation)),
c_quali AS (
  SELECT series, year, RoundNumber AS round_number, Abbreviation AS driver_id,
    CASE WHEN (CAST(Q1 AS VARCHAR) ILIKE '%nan') OR Q1 = 0 THEN NULL ELSE TRY_CAST(Q1 AS DECIMAL(9,3)) END AS q1_time,
    CASE WHEN (CAST(Q2 AS VARCHAR) ILIKE '%nan') OR Q2 = 0 THEN NULL ELSE TRY_CAST(Q2 AS DECIMAL(9,3)) END AS q2_time,
    CASE WHEN (CAST(Q3 AS VARCHAR) ILIKE '%nan') OR Q3 = 0 THEN NULL ELSE TRY_CAST(Q3 AS DECIMAL(9,3)) END AS q3_time,
    CASE WHEN (CAST(GridPosition AS VARCHAR) ILIKE '%nan') THEN NULL ELSE TRY_CAST(trunc(GridPosition) AS INTEGER) END AS grid_position
  FROM (SELECT q.*, row_number() OVER (PARTITION BY series, year, RoundNumber, Abbreviation
                    ORDER BY load_order DESC, msg_id DESC) AS rn
        FROM quali_results q
        WHERE EXISTS (SELECT 1 FROM c_sched_races r WHERE r.series = q.series AND r.year = q.year
                      AND r.RoundNumber = q.RoundNumber)) t
  WHERE rn = 1)
"""
