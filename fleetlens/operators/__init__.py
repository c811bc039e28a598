"""DataFrame -> DataFrame operators: cleaning, pairing, rollups and stored-table maintenance."""
