"""DataFrame -> DataFrame steps: history coding, its stepwise and incremental forms,
coverage reports, upload rollups, queue diff, link matching and row numbering."""
