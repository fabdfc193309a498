"""Reports on players, online time, results and gameplay, built on the model layer."""
