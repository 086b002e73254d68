WITH visits AS $visits
SELECT
    visit.grade AS from_grade,
    next_visit.grade AS to_grade,
    count(*) AS transitions,
    transitions / sum(transitions) OVER (PARTITION BY from_grade) AS share,
    avg(next_visit.date_inspection - visit.date_inspection) AS mean_days
FROM visits visit
ASOF JOIN visits next_visit ON visit.siret = next_visit.siret AND visit.date_inspection < next_visit.date_inspection
GROUP BY from_grade, to_grade
