-- Each logged storefront request once.
SELECT DISTINCT * FROM app_requests
