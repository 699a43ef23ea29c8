"""Readers and writers: release archives and their CSV members, download links in
HTML pages, a URL fetcher, range reads of database tables, partitioned writes,
catalog records and table comments."""
