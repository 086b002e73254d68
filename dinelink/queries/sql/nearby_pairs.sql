SELECT * EXCLUDE (metres, inspection, accepted) FROM $pairs
