"""Cross-corpus jobs for quarantined inputs, coverage, crawl backlogs and legal act citations."""
