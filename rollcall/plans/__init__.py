"""Named report and job plans over a data folder, and the versioned table store the jobs write."""
