"""Relational building blocks shared by the reports: de-duplicated facts, joins, checks, sampling."""
