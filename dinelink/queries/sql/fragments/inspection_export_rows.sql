-- Each exported inspection as one value, with its date.
SELECT snapshot_date, struct_pack(*COLUMNS(* EXCLUDE (snapshot_date))) AS inspection FROM inspection_exports
