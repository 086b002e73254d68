WITH judged AS $pairs
FROM $latest_accepted_pairs
