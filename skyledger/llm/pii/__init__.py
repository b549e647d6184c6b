"""PII detection using regex patterns, plus a skip-chain conditional random field (CRF) for the cases they miss."""
