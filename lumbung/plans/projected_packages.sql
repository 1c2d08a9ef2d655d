-- Requested columns (package_id, note) in request order, then the targets not yet among them.
SELECT package_id, note, package_name, status FROM tender_packages
