"""DataFrame-to-DataFrame operators: keys, ids, merges, mapping, reshaping, pairing and checks."""
