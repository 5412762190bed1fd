"""Writers: per-symbol CSV folders, JSON records with a field list, SQL views, bar tables."""
