"""Reports over imports and stored messages: trends, authors, networks and audits."""
