"""Jobs: operators composed over the named input tables of one folder."""
