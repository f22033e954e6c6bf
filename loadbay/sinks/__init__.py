"""Writers for tables, exports, archives, topics and delivery destinations.

Overwrites never delete data. New data is staged in a new folder, so a failed write changes nothing. It is
then published by updating a catalog entry, writing a commit file, or superseding the existing files.
"""
