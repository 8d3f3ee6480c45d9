-- Reference SQL for the seven reports, written independently of the DataFrame
-- code and run by the tests on DuckDB over the same tables (registered as views
-- under their table names). Each statement starts with a "-- name:" line.

-- name: service_report
with rev as (select id, sum(sales) as revenue from vans group by id),
     pay as (
       select c.id,
              count(distinct c.barcode) as products_carried,
              sum(c.price * c.quantity) as cost_carried,
              sum(p.weight * c.quantity) as weight_carried
       from contain c
       join (select distinct id, tag from vans) v on c.id = v.id and c.tag = v.tag
       left join products p on p.barcode = c.barcode
       group by c.id)
select s.id, s.long_name, s.home_base, s.manager,
       cast(coalesce(r.revenue, 0) as bigint) as revenue,
       cast(coalesce(p.products_carried, 0) as bigint) as products_carried,
       cast(coalesce(p.cost_carried, 0) as bigint) as cost_carried,
       cast(coalesce(p.weight_carried, 0) as bigint) as weight_carried
from delivery_services s
left join rev r on r.id = s.id
left join pay p on p.id = s.id;

-- name: owner_report
with f as (select distinct username, business from fund),
     n as (select username, count(*) as num_businesses from f group by username),
     k as (select f.username, count(distinct b.location) as num_locations,
                  max(b.rating) as highs, min(b.rating) as lows, sum(b.spent) as debt
           from f join businesses b on b.long_name = f.business group by f.username)
select u.username, u.first_name, u.last_name, u.address,
       cast(coalesce(n.num_businesses, 0) as bigint) as num_businesses,
       cast(coalesce(k.num_locations, 0) as bigint) as num_locations,
       cast(coalesce(k.highs, 0) as bigint) as highs,
       cast(coalesce(k.lows, 0) as bigint) as lows,
       cast(coalesce(k.debt, 0) as bigint) as debt
from users u
left join n on n.username = u.username
left join k on k.username = u.username
where u.is_owner;

-- name: driver_report
select e.username, e.driver.licenseID as licenseID,
       e.driver.successful_trips as successful_trips,
       cast((select count(*) from vans v where v.driven_by = e.username) as bigint) as num_vans
from employees e
where e.driver is not null;

-- name: worker_training_report
with t as (select distinct trainee, trainer from trains),
     n as (select trainer, count(distinct trainee) as num_trainees from trains group by trainer)
select e.username, u.first_name, u.last_name, t.trainer,
       cast(coalesce(n.num_trainees, 0) as bigint) as num_trainees,
       cast(coalesce(len(list_distinct(list_filter(e.certifications, lambda c: c is not null))), 0) as bigint)
         as num_certifications
from employees e
join users u on u.username = e.username
left join t on t.trainee = e.username
left join n on n.trainer = e.username
where e.worker;
