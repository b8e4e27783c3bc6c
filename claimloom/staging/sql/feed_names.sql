-- The four feeds.
SELECT unnest(['claims', 'patients', 'coverage', 'prior_auth']) AS feed
