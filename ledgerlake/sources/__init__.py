"""Feed schemas, feed readers, CSV delivery files, the versioned table store and exports."""
