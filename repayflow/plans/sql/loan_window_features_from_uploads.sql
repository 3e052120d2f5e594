-- @from_uploads loan_window_features
